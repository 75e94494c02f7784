"""Removes passages that repeat across documents, found by suffix arrays.

Suffixes that may share a long prefix have to meet in one shard.  Any ``length``
bytes hold one 24-byte anchor with the least hash, wherever they stand, so the
text around anchors that occur more than once is dealt out by anchor.  Each
shard sorts its suffixes by induced sorting, and permuted common prefixes tell
which byte strings occurred before.  An anchor with more text around it than a
shard holds has its strings dealt out one by one, by their digests, so that
only equal ones meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from newsgrid.llm.jaccard import row_key
from newsgrid.llm.suffixes import permuted_common_prefixes, suffix_array
from newsgrid.llm.text import stored, utf8

ANCHOR = 24
#: Bytes of a text whose anchors are found at once, and of a shard whose suffixes are sorted at once.
PIECE, SHARD = 1 << 20, 1 << 20
#: Most strings in a row that count as one place of their anchor, so that a text of one character needs few and small places.
STRETCH = 4096
#: How an anchor stands in its batch: just once, first of several, or a later one of several.
ALONE, FIRST, COPY = 0, 1, 2
#: One of this many places is looked at to find frequent anchors.
SAMPLE = 64
#: Stands for every frequent anchor.  One with this very hash is treated as frequent everywhere, which finds the same.
FREQUENT = 0
#: Bytes of a string's digest besides those in its shard key; fewer than any context has.
DIGEST = 12


def _anchor_hashes(a: np.ndarray) -> np.ndarray:
    """A hash of the 24 bytes from each position on."""
    n = len(a) - 7
    eight = np.empty(n, np.uint64)
    for j in range(min(8, n)):
        part = a[j:j + (len(a) - j) // 8 * 8].view("<u8")
        eight[j::8] = part[:len(eight[j::8])]
    h = (eight[:-16] * np.uint64(0x9E3779B97F4A7C15) ^ eight[8:-8]) * np.uint64(0xC2B2AE3D27D4EB4F) ^ eight[16:]
    h *= np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(32))


def anchors(data: bytes, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(hash, end, again)`` of the anchors of ``length``-byte strings in text order.

    ``end`` is the start at which an anchor ends to be theirs, and ``again`` says
    that it stands at several places up to there.
    """
    found = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, bool))]
    width = length - ANCHOR + 1
    for first in range(0, len(data) - length + 1, PIECE):
        h = _anchor_hashes(np.frombuffer(data[first:first + PIECE + length - 1], np.uint8))
        # 42 bits of the hash order the anchors; of equal ones the first counts.
        key = (h >> np.uint64(22) << np.uint64(21)) + np.arange(len(h), dtype=np.uint64)
        padded = np.full(-(-len(key) // width) * width, np.uint64(2 ** 64 - 1))
        padded[:len(key)] = key
        rows = padded.reshape(-1, width)
        ahead = np.minimum.accumulate(rows, axis=1).ravel()
        back = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
        n = len(h) - width + 1
        at = (np.minimum(back[:n], ahead[width - 1:width - 1 + n]) & np.uint64(2 ** 21 - 1)).astype(np.int64)
        # Text that repeats itself has the same anchor at many places in a row.
        changes = np.concatenate([[True], h[at[1:]] != h[at[:-1]]])
        since = np.arange(n) - np.maximum.accumulate(np.where(changes, np.arange(n), 0))
        starts = np.flatnonzero(since % STRETCH == 0)
        ends = np.append(starts[1:], n)
        found.append((h[at[starts]], ends + first, at[starts] != at[ends - 1]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _earlier_strings(contexts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """For each context the merged spans of its ``length``-byte strings that also start earlier, there or in one before."""
    sizes = np.array([len(c) + 1 for c in contexts])
    ends = np.cumsum(sizes)
    t = np.frombuffer(b"\0".join(contexts) + b"\0\0", np.uint8).astype(np.int16) + 2
    t[ends - 1], t[-1] = 1, 0
    sa = suffix_array(t)
    common = permuted_common_prefixes(t, sa)[sa]
    owner = np.repeat(np.arange(len(contexts)), sizes)
    first = np.flatnonzero(common < length)
    sizes_of = np.diff(np.append(first, len(sa)))
    again = np.zeros(len(t), bool)
    several = sizes_of > 1
    least = np.minimum.reduceat(sa, first)
    within = np.repeat(several, sizes_of)
    again[sa[within & (sa != np.repeat(least, sizes_of))]] = True
    again = again[:-1] & (np.arange(len(t) - 1) + length <= ends[owner] - 1)
    spans: list[list[tuple[int, int]]] = [[] for _ in contexts]
    starts = np.flatnonzero(again)
    if len(starts):
        breaks = np.flatnonzero((np.diff(starts) > length) | (np.diff(owner[starts]) > 0))
        for a, b in zip(starts[np.append(0, breaks + 1)].tolist(), starts[np.append(breaks, len(starts) - 1)].tolist()):
            base = int(ends[owner[a]] - sizes[owner[a]])
            spans[owner[a]].append((a - base, b - base + length))
    return spans


@F.pandas_udf(BinaryType())
def pack(texts: pd.Series) -> pd.Series:
    """Texts compressed for the shuffle that the two later steps share."""
    return texts.map(lambda data: None if data is None else zstandard.compress(data))


def unpack(packed: bytes | None) -> bytes:
    return zstandard.decompress(packed) if packed else b""


def packed_texts(documents: DataFrame) -> DataFrame:
    return documents.select("doc_id", row_key().alias("row_key"), pack(utf8("text")).alias("packed"))


def equal_texts(documents: DataFrame) -> DataFrame:
    """``row_key`` of every row whose whole text stands in an earlier row."""
    rows = documents.select("doc_id", row_key().alias("row_key"), F.md5(utf8("text")).alias("text_id"))
    first = rows.groupBy("text_id").agg(F.min(F.struct("doc_id", "row_key")).alias("first"), F.count(F.lit(1)).alias("n"))
    return (rows.join(first.where("n > 1"), "text_id").where(F.col("row_key") != F.col("first.row_key"))
                .select("row_key").distinct())


def frequent_anchors(found: DataFrame, length: int) -> DataFrame:
    """``anchor`` of those in so many places that the text around them may exceed a shard, judged by a sample of the places.

    Strings meet whether their anchor is listed or not, so the sample has no effect on what is found.
    """
    places = found.select("row_key", F.explode(F.arrays_zip("anchor", "end")).alias("a")).select("row_key", "a.*")
    return (places.where(F.pmod(F.xxhash64("row_key", "end"), F.lit(SAMPLE)) == 0).groupBy("anchor").agg(F.count(F.lit(1)).alias("n"))
                  .where(F.col("n") * (SAMPLE * 2 * length) > SHARD).select("anchor"))


def repeated_spans(documents: DataFrame, length: int = 100) -> DataFrame:
    """``row_key, start, end`` of bytes in ``length``-byte strings that start earlier in rows of ``doc_id, text``.

    Earlier means in a row with a smaller id (of equal ids, a smaller row key;
    a null id comes first) or before it in the same text.  Spans may overlap.
    Rows whose whole text occurred before are left out: all of it is repeated.
    """
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = [anchors(t or b"", length) for t in pdf["text"]]
            every = np.concatenate([x[0] for x in found]) if found else np.empty(0, np.uint64)
            _, first, back, counts = np.unique(every, return_index=True, return_inverse=True, return_counts=True)
            again = np.concatenate([x[2] for x in found]) if found else np.empty(0, bool)
            kind = np.where(counts[back] > 1, COPY, np.where(again, FIRST, ALONE)).astype(np.int8)
            kind[first[counts > 1]] = FIRST
            kinds = np.split(kind, np.cumsum([len(x[0]) for x in found])[:-1]) if found else []
            yield pd.DataFrame({"row_key": pdf["row_key"].array, "anchor": [x[0].view(np.int64) for x in found],
                                "end": [x[1] for x in found], "kind": kinds})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # The end stands only where it does not follow from the context or the length.
        columns = ["doc_id", "row_key", "shard_key", "start", "end", "context"]
        for pdf in batches:
            rows, seen, strings = [], {}, set()
            pdf = pdf.sort_values(["doc_id", "row_key"], na_position="first")
            for doc_id, key, packed, parts in zip(*(pdf[c] for c in ("doc_id", "row_key", "packed", "parts"))):
                text = unpack(packed)
                for p in sorted(parts, key=itemgetter("start")):
                    start, end = p["start"], p["end"] + length - 1
                    context = text[start:end]
                    # Of equal contexts at hand the first goes on; the others' strings all start earlier.
                    if context in seen:
                        if seen[context] != (key, start):  # else an equal row
                            rows.append((doc_id, key, key & 0x7FFFFFFF, start, end, None))
                        continue
                    seen[context] = key, start
                    if p["anchor"] != FREQUENT:
                        rows.append((doc_id, key, p["anchor"] & 0x7FFFFFFF, start, 0, context))
                        continue
                    again = None
                    for i in range(start, p["end"]):
                        digest = xxhash.xxh3_128_digest(text[i:i + length])
                        if digest not in strings:
                            strings.add(digest)
                            rows.append((doc_id, key, int.from_bytes(digest[:4]) & 0x7FFFFFFF, i, 0, digest[4:]))
                        elif again and again[1] == i + length - 1:
                            again[1] += 1
                        else:
                            if again:
                                rows.append((doc_id, key, key & 0x7FFFFFFF, *again, None))
                            again = [i, i + length]
                    if again:
                        rows.append((doc_id, key, key & 0x7FFFFFFF, *again, None))
                if len(rows) > 50_000:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
            yield pd.DataFrame(rows, columns=columns)

    def sort_shards(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        contexts: dict[bytes, tuple[int, int]] = {}
        strings: dict[bytes, tuple[int, int]] = {}
        copies, size, last = [], 0, None

        def search() -> pd.DataFrame:
            rows = [(key, start + a, start + b) for (key, start), found
                    in zip(contexts.values(), _earlier_strings(list(contexts), length) if contexts else []) for a, b in found]
            return pd.DataFrame(copies + rows, columns=["row_key", "start", "end"])

        for pdf in batches:
            for shard_key, key, start, end, context in zip(*(pdf[c].tolist() for c in ("shard_key", "row_key", "start", "end", "context"))):
                if shard_key != last:
                    if size > SHARD:
                        yield search()
                        contexts, copies, size = {}, [], 0
                    strings, last = {}, shard_key
                # Rows arrive by shard key and then in document order, so the first of equal contexts or strings is the earliest.
                if context is None:
                    copies.append((key, start, end))
                elif len(context) == DIGEST:
                    if strings.setdefault(context, (key, start)) != (key, start):
                        copies.append((key, start, start + length))
                elif contexts.setdefault(context, (key, start)) != (key, start):
                    copies.append((key, start, start + len(context)))
                else:
                    size += len(context) + 1
            if len(copies) > 50_000:
                yield pd.DataFrame(copies, columns=["row_key", "start", "end"])
                copies = []
        if contexts or copies:
            yield search()

    keyed = documents.select("doc_id", row_key().alias("row_key"), utf8("text"))
    found = stored(keyed.mapInPandas(find, "row_key long, anchor array<long>, end array<int>, kind array<byte>"), "anchors")
    starts = F.slice(F.concat(F.array(F.lit(0)), "end"), F.lit(1), F.size("end"))
    each = (found.select("row_key", F.explode(F.arrays_zip("anchor", starts.alias("start"), "end", "kind")).alias("a"))
                 .select("row_key", "a.*"))
    # An anchor that one batch holds many times is counted once for it, so frequent ones stay small.
    counted = each.where(F.col("kind") != COPY).withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("anchor")))
    several = counted.where((F.col("n") > 1) | (F.col("kind") == FIRST)).drop("n").unionByName(each.where(F.col("kind") == COPY))
    # Stored, so that its size is known when the join is planned.  Frequent anchors become one value.
    frequent = stored(frequent_anchors(found, length), "frequent-anchors").withColumnRenamed("anchor", "frequent")
    dealt = several.join(frequent, F.col("anchor") == F.col("frequent"), "left").withColumn("anchor", F.when(F.col("frequent").isNull(), F.col("anchor")).otherwise(FREQUENT))
    around = dealt.groupBy("row_key").agg(F.collect_list(F.struct("anchor", "start", "end")).alias("parts"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    contexts = (packed_texts(documents).join(around, "row_key").join(equal_texts(documents), "row_key", "left_anti")
                         .select("doc_id", "row_key", "packed", "parts")
                         .mapInPandas(cut, f"doc_id {id_type}, row_key long, shard_key int, start int, end int, context binary"))
    return (contexts.repartition("shard_key").sortWithinPartitions("shard_key", "doc_id", "row_key", "start")
                    .select("shard_key", "row_key", "start", "end", "context")
                    .mapInPandas(sort_shards, "row_key long, start long, end long"))


@F.pandas_udf(StringType())
def whole_characters(kept: pd.Series) -> pd.Series:
    """UTF-8 bytes as text, without the parts of characters that a cut left over."""
    return kept.map(lambda data: None if data is None else data.decode("utf-8", "ignore"))


def remove_repeats(documents: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id, row_key, n_bytes, removed, kept`` for every row of ``doc_id, text``.

    ``removed`` lists the maximal spans (``start, end`` in UTF-8 bytes) covered by
    ``length``-byte strings that start earlier, and ``kept`` the other bytes.
    Equal rows count as one document and all get its result.  A null text is
    empty.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for key, row, text, spans, copy in zip(*(pdf[c] for c in ("doc_id", "row_key", "packed", "spans", "copy"))):
                text, out, kept, at = unpack(text), [], [], 0
                found = [] if spans is None else [(x["start"], x["end"]) for x in spans]
                for s in [(0, len(text))] if copy and len(text) >= length else sorted(found):
                    if out and s[0] <= out[-1]["end"]:
                        out[-1]["end"] = max(out[-1]["end"], s[1])
                    else:
                        out.append({"start": s[0], "end": s[1]})
                for s in out:
                    kept.append(text[at:s["start"]])
                    at = s["end"]
                rows.append((key, row, len(text), out, b"".join(kept) + text[at:]))
            yield pd.DataFrame(rows, columns=["doc_id", "row_key", "n_bytes", "removed", "kept"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    spans = repeated_spans(documents, length).groupBy("row_key").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    copies = equal_texts(documents).withColumn("copy", F.lit(True))
    return packed_texts(documents).join(spans, "row_key", "left").join(copies, "row_key", "left").withColumn("copy", F.coalesce("copy", F.lit(False))).mapInPandas(
        cut, f"doc_id {kind}, row_key long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")
