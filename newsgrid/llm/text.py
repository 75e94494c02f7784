"""Word splitting, stable word hashes and stored intermediate tables."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgrid.plans import storage


def _folding(breaks: bytes = b"") -> bytes:
    """A byte table: A-Z to lower case, ASCII other than letters and digits to a space, ``breaks`` to a line feed."""
    table = bytearray(b" " * 128 + bytes(range(128, 256)))
    for b in range(128):
        if chr(b).isalnum():
            table[b] = ord(chr(b).lower())
    for b in breaks:
        table[b] = ord("\n")
    return bytes(table)


_WORDS = _folding()
_SENTENCES = _folding(b".!?\n")


def words(data: bytes | None) -> list[bytes]:
    """Lower-cased words of a UTF-8 text: runs of ASCII letters, digits and any non-ASCII characters."""
    return data.translate(_WORDS).split() if data else []


def sentences(data: bytes | None) -> list[bytes]:
    """The text folded as in ``words`` and cut at ``.``, ``!``, ``?`` and line feeds; byte positions are kept."""
    return data.translate(_SENTENCES).split(b"\n") if data else []


class WordHashes(dict):
    """64-bit hashes of words, equal in every process; remembers up to ``limit`` words."""

    def __init__(self, limit: int = 500_000):
        super().__init__()
        self.limit = limit

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(self) >= self.limit:
            self.clear()
        self[word] = value
        return value

    def of(self, found: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, found), np.uint64, len(found))


def mix(h: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that all their bits depend on all input bits."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def rolling(h: np.ndarray, k: int) -> np.ndarray:
    """Hashes of all runs of ``k`` consecutive values."""
    n = len(h) - k + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = h[:n].copy()
    for j in range(1, k):
        total = total * np.uint64(0x9E3779B97F4A7C15) + h[j:j + n]
    return mix(total)


def utf8(name: str) -> Column:
    """A text column as UTF-8 bytes under its own name, so that Python tasks get it without decoding."""
    return F.col(name).cast("string").cast("binary").alias(name)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, which cuts its lineage."""
    path = storage.new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def crc32_fold(key: str, folds: int) -> Column:
    """Fold number of a row: the CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds
