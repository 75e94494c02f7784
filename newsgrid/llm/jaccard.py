"""Similarity join of documents on word shingles with an LSH forest of MinHash signatures.

Each of several trees is a trie of the texts' labels, which are made of minima
in the tree's own order; a label is a whole number, so sorted labels are the
trie.  A text first matches only equal labels.  Its matched prefixes are then
shortened, always in the tree where that adds the fewest texts, until a text as
similar as the threshold is met with the wanted recall.  Texts that share a
matched prefix are compared by their real shingles.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgrid.llm.text import WordHashes, mix, rolling, stored, utf8, words
from newsgrid.operators.graph import linked_components

SHINGLE = 5
#: Trees, and minima in a label: a node of ROOT minima is the shortest prefix, then follow SYMBOLS single ones of BITS bits.
TREES, ROOT, SYMBOLS, BITS = 16, 4, 3, 7
DEPTH = ROOT + SYMBOLS
#: Largest number of texts of a bucket that one task compares with each other at once, and of their shingles.
BLOCK, BLOCK_SHINGLES = 1024, 4_000_000
_TREE_BITS = 60
_MEMBER = ["bucket", "i", "j", "own", "set_id", "buckets", "shingles"]


def shingles(known: WordHashes, data: bytes | None) -> np.ndarray:
    """Sorted hashes of all different runs of five words; a shorter text is one run of all its words."""
    h = known.of(words(data))
    return np.unique(rolling(h, min(SHINGLE, len(h)))) if len(h) else h


def _set_id(s: np.ndarray) -> str | None:
    return xxhash.xxh3_128_hexdigest(s.tobytes()) if len(s) else None


def _labels(s: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    """The text's label in each tree: the tree's number, a hash of the first minima and the low bits of each later one."""
    low = np.full(len(factors), 2 ** 32 - 1, np.uint32)
    halves = (s >> np.uint64(32)).astype(np.uint32)
    for a in range(0, len(s), 2048):
        part = halves[a:a + 2048]
        low = np.minimum(low, ((part ^ part >> np.uint32(15)) * factors[:, None] + shifts[:, None]).min(axis=1))
    minima = low.reshape(TREES, DEPTH).astype(np.uint64).T
    label = np.arange(TREES, dtype=np.uint64) << np.uint64(_TREE_BITS - BITS * SYMBOLS) | rolling(minima[:ROOT], ROOT)[0] >> np.uint64(64 - _TREE_BITS + BITS * SYMBOLS)
    for symbol in mix(minima[ROOT:]) >> np.uint64(64 - BITS):
        label = label << np.uint64(BITS) | symbol
    return label.view(np.int64)


def _whole_nodes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows sorted by ``label``, cut only between the shortest prefixes; one of these has at most 2 ** 21 labels."""
    rest = None
    for pdf in batches:
        pdf = pdf if rest is None else pd.concat([rest, pdf], ignore_index=True)
        node = pdf["label"].to_numpy() >> BITS * SYMBOLS
        cut = int(np.searchsorted(node, node[-1])) if len(node) else 0
        rest = pdf.iloc[cut:]
        if cut:
            yield pdf.iloc[:cut]
    if rest is not None and len(rest):
        yield rest


def _by_prefix(label: np.ndarray, values: np.ndarray, combine: np.ufunc) -> np.ndarray:
    """For each sorted label a row with ``values`` combined over all labels with the same prefix, by symbols left out."""
    found = np.empty((len(label), SYMBOLS + 1), np.int64)
    for short in range(SYMBOLS + 1):
        prefix = label >> BITS * short
        first = np.flatnonzero(np.concatenate([[True], prefix[1:] != prefix[:-1]]))
        found[:, short] = np.repeat(combine.reduceat(values, first), np.diff(np.append(first, len(label))))
    return found


def _count_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many texts share each prefix of a label, for labels that share their shortest one with another text."""
    for pdf in _whole_nodes(batches):
        sizes = _by_prefix(pdf["label"].to_numpy(), pdf["n"].to_numpy(), np.add)
        several = sizes[:, -1] > 1
        yield pd.DataFrame({"label": pdf["label"].to_numpy()[several], "sizes": pd.Series(list(sizes[several]), dtype=object)})


def _cut_trees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The bucket of each label: the shortest of its prefixes that some text matches.  Buckets of a tree do not overlap."""
    for pdf in _whole_nodes(batches):
        label = pdf["label"].to_numpy()
        wanted = _by_prefix(label, pdf["short"].to_numpy(), np.maximum) >= np.arange(SYMBOLS + 1)
        short = BITS * (SYMBOLS - np.argmax(wanted[:, ::-1], axis=1))
        yield pd.DataFrame({"label": label, "bucket": label >> short << short})


def shorten_prefixes(sizes: list[list[int]], threshold: float, recall: float) -> list[int]:
    """Symbols to leave out of a text's label in each tree.

    ``sizes`` holds how many texts share the text's prefix, by symbols left out,
    for the trees where others share its shortest one.  In all other trees it
    stands alone whatever the prefix, so the shortest one is free.
    """
    def log_miss(minima: int) -> float:
        return math.log1p(-min(threshold, 1 - 1e-9) ** minima)

    short = [0] * len(sizes)
    missed = (TREES - len(sizes)) * log_miss(ROOT) + len(sizes) * log_miss(DEPTH)
    shorter = [(size[1], tree) for tree, size in enumerate(sizes)]
    heapq.heapify(shorter)
    while shorter and missed > math.log(1 - recall):
        _, tree = heapq.heappop(shorter)
        missed += log_miss(DEPTH - short[tree] - 1) - log_miss(DEPTH - short[tree])
        short[tree] += 1
        if short[tree] < SYMBOLS:
            heapq.heappush(shorter, (sizes[tree][short[tree] + 1], tree))
    return short


def row_key() -> Column:
    """A hash that tells rows apart by id and text, null or not; equal rows share it."""
    return F.xxhash64(F.col("doc_id"), F.col("text"))


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each two sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    several = counts > 1
    new = np.cumsum(several) - 1
    owner, column = owner[several[column]], new[column[several[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(several.sum()), 4096):
        a, b = np.searchsorted(column, [first, first + 4096])
        x = np.zeros((len(sets), 4096), np.float32)
        x[owner[a:b], column[a:b] - first] = 1
        shared += x @ x.T
    return shared


def _groups(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[tuple[int, int, int], dict[str, tuple]]]:
    """Rows with equal ``bucket, i, j``, which arrive next to each other; each text once."""
    at, found = None, {}
    for pdf in batches:
        for bucket, i, j, own, text, buckets, shingled in zip(*(pdf[c].tolist() for c in _MEMBER)):
            if (bucket, i, j) != at:
                if found:
                    yield at, found
                at, found = (bucket, i, j), {}
            found[text] = own, buckets, shingled
    if found:
        yield at, found


def _compare(at: tuple[int, int, int], group: dict[str, tuple], threshold: float) -> list[tuple[str, str, int]]:
    """Links within one block, or between two, of a bucket: each linked text with its number of links and a root.

    A pair counts in the first of its common buckets only.  The roots join the
    same texts as the links do.
    """
    if len(group) < 2:
        return []
    ids, (own, buckets, sets) = list(group), zip(*group.values())
    sets = [np.frombuffer(x, np.uint64) for x in sets]
    sizes = np.array([len(s) for s in sets], np.float32)
    shared = _overlaps(sets)
    linked = shared >= threshold * (sizes[:, None] + sizes - shared) - 1e-3
    np.fill_diagonal(linked, False)
    bucket, i, j = at
    if i != j:
        linked &= np.array(own)[:, None] != np.array(own)
    # Where a text has no bucket, its own number stands under that of the next tree, which no bucket there has.
    other = (np.arange(TREES, dtype=np.uint64) + np.uint64(1)) % np.uint64(TREES) << np.uint64(_TREE_BITS)
    trees = (other + np.arange(len(sets), dtype=np.uint64)[:, None]).view(np.int64)
    for r, found in enumerate(buckets):
        found = np.asarray(found, np.int64)
        trees[r, found >> _TREE_BITS & TREES - 1] = found
    for t in range(bucket >> _TREE_BITS & TREES - 1):
        linked &= trees[:, t][:, None] != trees[:, t]
    root, free = np.arange(len(sets)), linked.any(axis=1)
    while free.any():
        start = int(free.argmax())
        inside = np.zeros(len(sets), bool)
        front = np.array([start])
        while len(front):
            inside[front] = True
            front = np.flatnonzero(linked[front].any(axis=0) & ~inside)
        root[inside] = start
        free &= ~inside
    return [(ids[r], ids[root[r]], n) for r, n in enumerate(linked.sum(axis=1).tolist()) if n]


def similar_documents(documents: DataFrame, threshold: float = 0.8, recall: float = 0.998) -> DataFrame:
    """``doc_id, row_key, class_id, class_key, n_links, n_copies`` for every row of ``doc_id, text``.

    Two texts are linked if the Jaccard similarity of their sets of five-word
    shingles is at least ``threshold``; classes follow links transitively.
    ``class_id`` and ``class_key`` are the id and row key of the class's first
    row by id.  ``n_links`` counts linked texts with other shingles and
    ``n_copies`` the rows with the same ones, itself included.  A null or
    wordless text is a class of its own.  Rows with equal shingles are compared
    once, and large buckets are compared in blocks by different tasks.

    ``recall`` is the least chance that two texts exactly as similar as
    ``threshold`` are compared; it is higher for more similar ones.
    """
    if 1 - (1 - threshold ** ROOT) ** TREES < recall:
        raise ValueError(f"the shortest prefixes find texts of similarity {threshold} with a lower recall than {recall}")
    rng = np.random.default_rng(11)
    factors = rng.integers(1, 2 ** 31, TREES * DEPTH, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 2 ** 32, TREES * DEPTH, dtype=np.uint32)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for pdf in batches:
            sets = [shingles(known, t) for t in pdf["text"]]
            yield pd.DataFrame({"doc_id": pdf["doc_id"].array, "row_key": pdf["row_key"].array,
                                "set_id": [_set_id(s) for s in sets], "n_shingles": [len(s) for s in sets],
                                "labels": [_labels(s, factors, shifts) if len(s) else None for s in sets]})

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for pdf in batches:
            yield pd.DataFrame({"set_id": pdf["set_id"].array, "shingles": [shingles(known, t).tobytes() for t in pdf["text"]]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[tuple[str, str, int]] = []
        for at, group in _groups(batches):
            rows += _compare(at, group, threshold)
            if len(rows) > 10_000:
                yield pd.DataFrame(rows, columns=["set_id", "root", "n_links"])
                rows = []
        yield pd.DataFrame(rows, columns=["set_id", "root", "n_links"])

    def shorten(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            pdf["label"] = pdf["trees"].map(lambda trees: [t["label"] for t in trees]).astype(object)
            pdf["short"] = pdf["trees"].map(lambda trees: shorten_prefixes([t["sizes"] for t in trees], threshold, recall)).astype(object)
            yield pdf[["set_id", "n_shingles", "label", "short"]]

    kind = documents.schema["doc_id"].dataType.simpleString()
    keyed = documents.select("doc_id", row_key().alias("row_key"), utf8("text"))
    rows = stored(keyed.mapInPandas(sign, f"doc_id {kind}, row_key long, set_id string, n_shingles long, labels array<long>"), "signatures")

    def in_tries(labels: DataFrame) -> DataFrame:
        return labels.repartition(F.shiftright("label", BITS * SYMBOLS)).sortWithinPartitions("label")

    texts = rows.where("set_id is not null").groupBy("set_id").agg(F.first("n_shingles").alias("n_shingles"), F.first("labels").alias("labels"))
    labelled = texts.select("set_id", "n_shingles", F.explode("labels").alias("label"))
    sizes = in_tries(labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n"))).mapInPandas(_count_texts, "label long, sizes array<long>")
    matched = stored(labelled.join(sizes, "label").groupBy("set_id", "n_shingles").agg(F.collect_list(F.struct("label", "sizes")).alias("trees"))
                             .mapInPandas(shorten, "set_id string, n_shingles long, label array<long>, short array<long>")
                             .select("set_id", "n_shingles", F.explode(F.arrays_zip("label", "short")).alias("t")).select("set_id", "n_shingles", "t.*"), "prefixes")
    cuts = in_tries(matched.groupBy("label").agg(F.max("short").alias("short"))).mapInPandas(_cut_trees, "label long, bucket long")
    texts = stored(matched.join(cuts, "label").select("set_id", "n_shingles", "bucket"), "matches")
    buckets = texts.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("n_shingles"),
                                          F.sum(F.xxhash64("set_id").cast("decimal(20,0)")).alias("content"))
    # Trees often gather the very same texts; one of such buckets is enough.
    chosen = (buckets.where("n > 1").groupBy("n", "content").agg(F.min("bucket").alias("bucket"), F.first("n_shingles").alias("n_shingles"))
                     .select("bucket", F.ceil(F.greatest(F.col("n") / BLOCK, F.col("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks")))
    members = stored(texts.select("set_id", "bucket").join(chosen, "bucket"), "buckets")

    wanted = rows.join(members.select("set_id").distinct(), "set_id", "left_semi").groupBy("set_id").agg(F.min("row_key").alias("row_key"))
    sets = keyed.select("row_key", "text").join(wanted, "row_key").select("set_id", "text").mapInPandas(collect, "set_id string, shingles binary")
    buckets = members.groupBy("set_id").agg(F.collect_list("bucket").alias("buckets"))
    spread = (members.withColumn("own", F.pmod(F.xxhash64("set_id"), "blocks").cast("int"))
                     .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                     .select("set_id", "bucket", "own", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))
    found = stored(spread.join(buckets.join(sets, "set_id"), "set_id").repartition("bucket", "i", "j")
                         .sortWithinPartitions("bucket", "i", "j").select(*_MEMBER)
                         .mapInPandas(compare, "set_id string, root string, n_links long"), "links")

    links = found.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    labels = linked_components(found.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    copies = (rows.where("set_id is not null").groupBy("set_id").agg(F.count(F.lit(1)).alias("n_copies"), F.min(F.struct("doc_id", "row_key")).alias("first"))
                  .join(links, "set_id", "left").join(labels.withColumnRenamed("node", "set_id"), "set_id", "left")
                  .withColumn("label", F.coalesce("label", "set_id")))
    firsts = copies.groupBy("label").agg(F.min("first").alias("class"))
    classes = copies.join(firsts, "label").select("set_id", "class", "n_links", "n_copies")
    own = F.struct("doc_id", "row_key")
    return (rows.join(classes, "set_id", "left").withColumn("class", F.coalesce("class", own))
                .select("doc_id", "row_key", F.col("class.doc_id").alias("class_id"), F.col("class.row_key").alias("class_key"),
                        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("n_copies", F.lit(1)).alias("n_copies")))


def keep_one(documents: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The documents without near copies: of every class the first row by id stays, with all its columns unchanged.

    Repeated rows are copies of each other.  Null and wordless texts have no
    copies but equal rows.
    """
    keep = similar_documents(documents, threshold).where("row_key = class_key").select(F.col("row_key").alias("key"))
    rows = documents.select(row_key().alias("key"), F.struct("*").alias("row"))
    return rows.join(keep, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
