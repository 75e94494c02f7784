"""Packs documents into training sequences along a space-filling curve.

Each document's hashed words are projected to three dimensions and numbered by
a Hilbert curve.  Spark deals the documents to ranges of the curve that hold
about equally many bytes and sorts each by that number, so that neighbours in a
sequence use similar words, and every range is cut into sequences without gaps.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from pyspark.sql.window import Window

from newsgrid.llm.text import WordHashes, mix, stored, utf8, words

DIMENSIONS, BITS = 3, 10
#: Bytes of text that a range of the curve holds.
RANGE_BYTES = 16 << 20
#: The curve is weighed in at most 2**18 cells of this many keys.
CELL = 1 << 12
#: Python splits text at these four, the tokenizer does not.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_PIECES = re.compile(r"(?:\S|[\x1c-\x1f])+")
#: The tokenizer always parts these from the letters before them.
_MARKS = ".,!?;:#$%&*"
PIECE = ("start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def hilbert(points: np.ndarray) -> np.ndarray:
    """Positions along the Hilbert curve of rows of ``DIMENSIONS`` integers of ``BITS`` bits."""
    x = points.T.astype(np.int64).copy()
    for bit in reversed(range(1, BITS)):
        q, low = 1 << bit, (1 << bit) - 1
        for i in range(DIMENSIONS):
            up = (x[i] & q) > 0
            swap = np.where(up, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(up, low, swap)
            x[i] ^= swap
    for i in range(1, DIMENSIONS):
        x[i] ^= x[i - 1]
    flip = np.zeros_like(x[0])
    for bit in range(1, BITS):
        flip ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flip
    key = np.zeros_like(x[0])
    for bit in reversed(range(BITS)):
        for i in range(DIMENSIONS):
            key = key << 1 | (x[i] >> bit & 1)
    return key


def _project(h: np.ndarray) -> np.ndarray:
    """The word counts, scaled to unit length so that long texts lie no further out, along random directions."""
    if not len(h):
        return np.zeros(DIMENSIONS)
    h, n = np.unique(h, return_counts=True)
    h = mix(h)
    parts = np.array([(h >> np.uint64(16 * i) & np.uint64(0xFFFF)).astype(float) @ n for i in range(DIMENSIONS)])
    return (parts / 65535 - n.sum() / 2) * np.sqrt(12 / (n @ n))


@F.pandas_udf(LongType())
def curve_key(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Hilbert number of each text; a null or wordless text lies at the centre."""
    known = WordHashes()
    for texts in batches:
        spread = np.array([_project(known.of(words(t))) for t in texts]).reshape(-1, DIMENSIONS)
        yield pd.Series(hilbert(((np.tanh(spread / 2) + 1) / 2 * ((1 << BITS) - 1)).round()))


class _Tokens(dict):
    """Token ids, as little-endian 32-bit bytes, of the pieces of text between white space."""

    def __init__(self, path: str, limit: int = 400_000):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.limit = Tokenizer.from_file(path), limit
        self.model = self.tokenizer.model
        # Letters below U+0300 never combine with each other, so words of them can be spelt letter by letter.
        spelt = {c: self._spell(c) for c in map(chr, range(0x300)) if c.isalpha()}
        self.spelling = {ord(c): parts[0] for c, parts in spelt.items() if len(parts) == 1}
        self.is_word = re.compile(f"[{''.join(map(chr, self.spelling))}]+").fullmatch

    def _spell(self, letter: str) -> list[str]:
        """The parts of the letter as the tokenizer's model reads them, after folding and byte encoding."""
        return [part for part, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(letter))]

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.limit:
            self.clear()
        head = piece.rstrip(_MARKS)
        if not self.is_word(head):
            value = np.array(self.tokenizer.encode(piece, add_special_tokens=False).ids, "<u4").tobytes()
        elif head != piece:
            value = self[head] + self[piece[len(head):]]
        else:
            ids = [t.id for t in self.model.tokenize(piece.translate(self.spelling))]
            value = struct.pack(f"<{len(ids)}I", *ids)
        self[piece] = value
        return value

    def of(self, text: str) -> bytes:
        pieces = _PIECES.findall(text) if _SEPARATORS.search(text) else text.split()
        return b"".join(map(self.__getitem__, pieces))


def pack(documents: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Pieces of all rows of ``doc_id, text``: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    A document is its token ids and then ``end_id``; a null text is empty.
    ``tokenizer_path`` names a ``tokenizers`` file that every executor can read
    and that drops white space and splits letters from other characters, so a
    text may be tokenised word by word.
    Documents are cut where a sequence is full.  Only the last sequence of each
    range is shorter than ``length`` and needs padding.  A crowded cell of the
    curve, such as that of many equal texts, is dealt to several ranges by a
    hash of the id.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens, end = _Tokens(tokenizer_path), np.array([end_id], "<u4").tobytes()
        sequence, used = TaskContext.get().partitionId() << 36, 0
        for pdf in batches:
            rows = []
            for key, text in zip(pdf["doc_id"], pdf["text"]):
                ids = tokens.of(text or "") + end
                n, start = len(ids) // 4, 0
                while start < n:
                    take = min(n - start, length - used)
                    rows.append((key, start, take, ids[4 * start:4 * (start + take)], n, sequence, used))
                    start, used = start + take, used + take
                    if used == length:
                        sequence, used = sequence + 1, 0
            yield pd.DataFrame(rows, columns=["doc_id", *(x.split()[0] for x in PIECE.split(", "))])

    kind = documents.schema["doc_id"].dataType.simpleString()
    # Stored, as the keys are read once to weigh the curve and again to deal the documents out.
    keyed = stored(documents.select("doc_id", F.col("text").cast("string").alias("text"), curve_key(utf8("text")).alias("key"),
                                    (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("weight")), "curve")
    ranges, n = _ranges(keyed)
    return (ranges.repartitionById(n, F.col("range")).sortWithinPartitions("key", F.xxhash64("doc_id")).select("doc_id", "text")
                  .mapInPandas(cut, f"doc_id {kind}, {PIECE}"))


def _ranges(keyed: DataFrame, size: int = RANGE_BYTES) -> tuple[DataFrame, int]:
    """Adds the ``range`` of the curve that each row of ``key, weight, doc_id`` belongs to; also the number of ranges."""
    cells = keyed.groupBy((F.col("key") / CELL).cast("int").alias("cell")).agg(F.sum("weight").alias("held"))
    total = cells.agg(F.sum("held")).first()[0] or 1
    n = -(-total // size)
    before = cells.withColumn("before", F.sum("held").over(Window.orderBy("cell")) - F.col("held"))
    within = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    place = (F.col("before") + F.col("held") * within) / total
    # There are at most 2**18 cells, however many documents.
    dealt = keyed.withColumn("cell", (F.col("key") / CELL).cast("int")).join(F.broadcast(before), "cell")
    return dealt.withColumn("range", F.least(F.floor(place * n), F.lit(n - 1)).cast("int")), n
