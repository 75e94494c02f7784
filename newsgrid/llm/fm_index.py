"""Finds benchmark passages in training documents with an FM-index per shard.

Each task gathers documents into shards of bounded size.  A shard's words are
indexed by their Burrows-Wheeler transform in a wavelet matrix; all benchmark
windows are searched backwards at once by its ranks, and sampled suffix
positions locate their occurrences, which merge into spans to remove.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
from pyarrow.fs import FileSystem
from pyarrow.parquet import ParquetFile
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgrid.llm.suffixes import suffix_array
from newsgrid.llm.text import utf8, words
from newsgrid.plans import storage

#: Each this many text positions, the index keeps one.
SAMPLE = 8
SHARD_WORDS = 2_000_000
#: Benchmark words that a task searches at a time, and words of an item stored in one row.
BLOCK_BYTES = 4 << 20
PIECE_WORDS = 10_000


class FMIndex:
    """Backward search over a text of integers from 1."""

    def __init__(self, text: np.ndarray):
        t = np.append(text, 0)
        sa = suffix_array(t)
        self.bwt = t[sa - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(t))])
        self.sampled = sa % SAMPLE == 0
        self.slot = np.cumsum(self.sampled) - 1
        self.places = sa[self.sampled]
        self.levels = []
        rest = self.bwt
        for bit in reversed(range(max(int(t.max()).bit_length(), 1))):
            ones = (rest >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), int((~ones).sum())))
            rest = np.concatenate([rest[~ones], rest[ones]])

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands in the transform before each position."""
        start = np.zeros_like(at)
        for bit, ones, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            at = np.where(one, zeros + ones[at], at - ones[at])
            start = np.where(one, zeros + ones[start], start - ones[start])
        return at - start

    def search(self, patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(pattern, position)`` of every occurrence of the rows of ``patterns``."""
        known = (patterns < len(self.before) - 1).all(axis=1)
        which = np.flatnonzero(known)
        low, high = np.zeros(len(which), np.int64), np.full(len(which), len(self.bwt), np.int64)
        for column in patterns.T[::-1]:
            c = column[which]
            low, high = self.before[c] + self.rank(c, low), self.before[c] + self.rank(c, high)
            some = high > low
            which, low, high = which[some], low[some], high[some]
        counts = high - low
        row = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        return np.repeat(which, counts), self.locate(row)

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Text positions of the suffixes at the given ranks, walking back to the nearest sampled one."""
        steps, found = np.zeros_like(row), np.empty_like(row)
        left = np.arange(len(row))
        while len(left):
            hit = self.sampled[row[left]]
            found[left[hit]] = self.places[self.slot[row[left[hit]]]] + steps[left[hit]]
            left = left[~hit]
            c = self.bwt[row[left]]
            row[left] = self.before[c] + self.rank(c, row[left])
            steps[left] += 1
        return found


@dataclass
class Phrases:
    """Windows of a block of benchmark texts: their words' numbers, and the windows of each length with their items.

    Window ``w`` of a length belongs to ``items[first[w]:first[w + 1]]``.
    """

    number: dict[bytes, int]
    windows: dict[int, tuple[np.ndarray, list[str | None], np.ndarray]]
    shortest: int


def phrases(texts: list[tuple[str | None, bytes]], window: int) -> Phrases:
    """All runs of ``window`` words of each text; a text of fewer words is one run."""
    number: dict[bytes, int] = {}
    found: dict[int, list[tuple[str | None, np.ndarray]]] = {}
    for item_id, text in texts:
        ids = np.array([number.setdefault(w, len(number) + 2) for w in text.split(b" ")], np.int64)
        n = min(window, len(ids))
        found.setdefault(n, []).append((item_id, np.lib.stride_tricks.sliding_window_view(ids, n)))
    windows = {}
    for n, runs in found.items():
        different, which = np.unique(np.concatenate([r for _, r in runs]), axis=0, return_inverse=True)
        owner = np.repeat(np.arange(len(runs)), [len(r) for _, r in runs])[np.argsort(which, kind="stable")]
        first = np.concatenate([[0], np.cumsum(np.bincount(which))])
        windows[n] = different, [runs[i][0] for i in owner.tolist()], first
    return Phrases(number, windows, min(windows, default=0))


def store_benchmark(benchmark: DataFrame, window: int) -> list[str]:
    """Writes the words of all items to the shared folder and returns the files' addresses.

    Long items are cut into pieces that overlap by ``window - 1`` words, so that
    each window lies in one piece.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for item_id, data in zip(pdf["item_id"], pdf["text"]):
                found = words(data)
                starts = range(0, max(len(found) - window + 1, min(len(found), 1)), PIECE_WORDS)
                yield pd.DataFrame({"item_id": [item_id] * len(starts),
                                    "words": [b" ".join(found[i:i + PIECE_WORDS + window - 1]) for i in starts]}, dtype=object)

    path = storage.new_run_dir(benchmark.sparkSession, "benchmark")
    schema = "item_id string, words binary"
    (benchmark.select(F.col("item_id").cast("string"), utf8("text")).mapInPandas(cut, schema)
              .write.option("parquet.block.size", BLOCK_BYTES).parquet(path))
    return benchmark.sparkSession.read.schema(schema).parquet(path).inputFiles()


def stored_phrases(files: list[str], window: int, block_bytes: int) -> Iterator[Phrases]:
    """The stored benchmark in blocks of about ``block_bytes``, each read when it is asked for."""
    rows, size = [], 0
    for address in files:
        system, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", address))
        with system.open_input_file(path) as file:
            for batch in ParquetFile(file).iter_batches(batch_size=16):
                for row in batch.to_pylist():
                    rows.append((row["item_id"], row["words"]))
                    size += len(row["words"])
                    if size >= block_bytes:
                        yield phrases(rows, window)
                        rows, size = [], 0
    if rows:
        yield phrases(rows, window)


def _search_shard(docs: list[np.ndarray], p: Phrases) -> tuple[list[list[tuple[int, int]]], list[set[str]]]:
    """Merged word spans and item ids for each document, given as its words' numbers (0: not in any item)."""
    spans: list[list[tuple[int, int]]] = [[] for _ in docs]
    items: list[set[str]] = [set() for _ in docs]
    lengths = np.array([len(d) for d in docs])
    starts = np.cumsum(lengths + 1) - lengths - 1
    text = np.zeros(int((lengths + 1).sum()), np.int64)
    for d, s in zip(docs, starts):
        text[s:s + len(d)] = d
    # A window lies within a run of known words, so runs shorter than every window stay out of the index.
    gaps = np.concatenate([[-1], np.flatnonzero(text == 0)])
    long = np.flatnonzero(np.diff(gaps) > p.shortest)
    if not p.windows or not len(long):
        return spans, items
    sizes = gaps[long + 1] - gaps[long]
    origin = np.repeat(gaps[long] + 1 - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    index = FMIndex(np.maximum(text[origin], 1))
    inside = np.zeros(len(text) + 1, np.int64)
    for n, (runs, owners, first) in p.windows.items():
        which, at = index.search(runs)
        at = origin[at]
        np.add.at(inside, at, 1)
        np.add.at(inside, at + n, -1)
        for w, d in set(zip(which.tolist(), (np.searchsorted(starts, at, side="right") - 1).tolist())):
            items[d].update(owners[first[w]:first[w + 1]])
    hit = np.concatenate([[False], np.cumsum(inside) > 0])
    turns = np.flatnonzero(hit[1:] != hit[:-1])
    for a, b in turns.reshape(-1, 2):
        d = int(np.searchsorted(starts, a, side="right")) - 1
        spans[d].append((int(a - starts[d]), int(b - starts[d])))
    return spans, items


def find_passages(documents: DataFrame, benchmark: DataFrame, window: int = 13,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id, n_words, spans, item_ids`` for every row of ``doc_id, text``.

    ``spans`` are word ranges (start, end) inside occurrences of a benchmark
    window, merged where they touch; ``item_ids`` are the benchmark items of
    those windows as text.  Null and wordless texts have neither, nor do null
    and wordless items.  Tasks read the benchmark from the session's shared
    folder, which must be of a kind that pyarrow opens too (local or mounted,
    HDFS, S3, GCS, ABFS), and hold one block of
    about ``block_bytes`` of it at a time.
    """
    files = store_benchmark(benchmark, window)

    def blocks() -> Iterator[Phrases]:
        return stored_phrases(files, window, block_bytes)

    def search(keys: list, texts: list[list[bytes]], benchmark_blocks: Iterable[Phrases]) -> pd.DataFrame:
        spans: list[list[tuple[int, int]]] = [[] for _ in keys]
        items: list[set[str | None]] = [set() for _ in keys]
        for p in benchmark_blocks:
            numbered = [np.fromiter((p.number.get(w, 0) for w in t), np.int64, len(t)) for t in texts]
            for k, (s, i) in enumerate(zip(*_search_shard(numbered, p))):
                spans[k] += s
                items[k] |= i
        return pd.DataFrame({"doc_id": keys, "n_words": [len(t) for t in texts], "spans": [merged(s) for s in spans],
                             "item_ids": [sorted(i - {None}) for i in items]})

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A benchmark of a single block is read once for all shards of the task.
        held = list(islice(blocks(), 2))
        several = len(held) > 1
        if several:
            held.clear()
        keys, texts, total = [], [], 0
        for pdf in batches:
            for key, data in zip(pdf["doc_id"], pdf["text"]):
                found = words(data)
                keys.append(key)
                texts.append(found)
                total += len(found)
                if total >= SHARD_WORDS:
                    yield search(keys, texts, blocks() if several else held)
                    keys, texts, total = [], [], 0
        if keys:
            yield search(keys, texts, blocks() if several else held)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", utf8("text")).mapInPandas(
        apply, f"doc_id {kind}, n_words long, spans array<struct<start:long,end:long>>, item_ids array<string>")


def merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Sorted spans, joined where they touch or overlap."""
    out: list[dict[str, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], b)
        else:
            out.append({"start": a, "end": b})
    return out
