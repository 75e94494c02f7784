"""Language identification with error-correcting output codes.

Every language gets a codeword of bits.  One binary classifier per bit tells
the languages with a 1 from those with a 0 by hashed character trigrams, and
the language whose codeword costs the least loss over all bits wins.  A bit
weighs as much as it separates its two sides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgrid.llm.text import utf8

UNDETERMINED = "und"
BUCKETS = 1 << 13


def trigram_shares(data: bytes) -> np.ndarray:
    """Share of each hashed byte trigram in a text of lower-cased ASCII, framed by spaces."""
    a = np.frombuffer(b" " + data.lower() + b" ", np.uint8).astype(np.uint32)
    h = ((a[:-2] | a[1:-1] << np.uint32(8) | a[2:] << np.uint32(16)) * np.uint32(2654435761)) >> np.uint32(19)
    return np.bincount(h, minlength=BUCKETS) / max(len(h), 1)


@dataclass
class CodeModel:
    """``codes`` is languages x bits of +1 or -1; ``weights`` is buckets x bits; ``power`` weighs the bits."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    power: np.ndarray

    def decode(self, shares: np.ndarray) -> tuple[str, float, bool]:
        """Nearest codeword, its probability, and whether a second codeword is nearly as near."""
        loss = np.exp(-self.codes * (shares @ self.weights)) @ self.power
        chance = np.exp(-8 * (loss - loss.min()))
        chance /= chance.sum()
        best = int(chance.argmax())
        return self.languages[best], float(chance[best]), bool(chance[best] < 0.6)


def codewords(n: int) -> np.ndarray:
    """All splits of up to five languages; for more, the random code of 200 tries with the widest least distance."""
    if n <= 5:
        bits = [[1 if s >> i & 1 else -1 for i in range(n)] for s in range(1, 1 << n, 2) if s != (1 << n) - 1]
        return np.array(bits, dtype=float).reshape(len(bits), n).T
    rng, best, widest = np.random.default_rng(7), None, -1
    for _ in range(200):
        code = rng.choice([-1.0, 1.0], (n, int(np.ceil(10 * np.log2(n)))))
        code = code[:, np.abs(code.sum(axis=0)) < n]
        apart = int(min((code[i] != code[j]).sum() for i in range(n) for j in range(i)))
        if apart > widest:
            best, widest = code, apart
    return best


def train(labelled: DataFrame) -> CodeModel:
    """Learns from every row of ``text, lang``; rows without either are left out.

    A document counts once whatever its length.  Only one number per language
    and trigram bucket reaches Spark's driver.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for pdf in batches:
            for data, lang in zip(pdf["text"], pdf["lang"]):
                total[lang] = total.get(lang, 0) + trigram_shares(data)
        for lang, t in total.items():
            used = np.flatnonzero(t)
            yield pd.DataFrame({"lang": lang, "bucket": used, "share": t[used]})

    rows = labelled.where("text is not null and lang is not null").select(utf8("text"), F.col("lang").cast("string"))
    sums = (rows.mapInPandas(count, "lang string, bucket int, share double")
                .groupBy("lang", "bucket").agg(F.sum("share").alias("share")).toPandas())
    languages = sorted(sums["lang"].unique())
    profile = np.zeros((len(languages), BUCKETS))
    profile[sums["lang"].map({x: i for i, x in enumerate(languages)}).to_numpy(int), sums["bucket"].to_numpy(int)] = sums["share"]
    profile = (profile + 1e-9) / np.maximum(profile.sum(axis=1, keepdims=True), 1e-9)
    codes = codewords(len(languages))
    ones, zeros = (codes > 0).astype(float), (codes < 0).astype(float)
    floor = 1e-5
    weights = (np.log(ones.T @ profile / np.maximum(ones.sum(axis=0), 1)[:, None] + floor)
               - np.log(zeros.T @ profile / np.maximum(zeros.sum(axis=0), 1)[:, None] + floor)).T
    margins = codes * (profile @ weights)
    typical = np.maximum(margins.mean(axis=0), 1e-9) if codes.size else np.ones(0)
    power = np.clip(margins.min(axis=0) / typical, 0.05, 1) if codes.size else np.ones(0)
    return CodeModel(languages, codes, weights / typical, power / max(power.sum(), 1e-9))


def identify(documents: DataFrame, model: CodeModel) -> DataFrame:
    """``doc_id, lang_pred, score, ambiguous`` for every row of ``doc_id, text``.

    A text that is null or has no letter, and any text under a model without
    languages, is ``und`` with score 0.
    """
    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = [model.decode(trigram_shares(t)) if known and model.languages else (UNDETERMINED, 0.0, True)
                     for t, known in zip(pdf["text"], pdf["known"])]
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "lang_pred": [x[0] for x in found],
                                "score": [x[1] for x in found], "ambiguous": [x[2] for x in found]})

    kind = documents.schema["doc_id"].dataType.simpleString()
    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("known")
    return (documents.select("doc_id", known, utf8("text"))
                     .mapInPandas(predict, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean"))
