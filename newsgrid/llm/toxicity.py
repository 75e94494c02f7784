"""Toxicity by multiple-instance learning: only documents are labelled, sentences are scored.

A document is toxic if any of its sentences is, so its probability is the
noisy-or of its sentences' probabilities.  The gradient of the document's loss
flows to the sentences that explain it, which is what lets the model point at
them afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgrid.llm.text import sentences, utf8

#: Largest number of documents of each label that the model is fitted on.
TRAINING_DOCUMENTS = 2000


STEM = 5


def features(sentence: bytes) -> set[bytes]:
    """The words of a folded sentence, and the first ``STEM`` bytes of longer ones with a star, which inflected forms share."""
    found = set(sentence.split())
    return found | {w[:STEM] + b"*" for w in found if len(w) > STEM}


@dataclass
class SentenceModel:
    """Log-odds of a sentence: ``bias`` plus the weight of each of its features."""

    bias: float
    weights: dict[bytes, float]

    def score(self, data: bytes | None) -> tuple[float, list[tuple[int, int, float]]]:
        """The document's probability, and ``(first byte, end byte, probability)`` of each likely toxic sentence."""
        clean, start, found, get = 0.0, 0, [], self.weights.get
        none = -np.log1p(np.exp(self.bias))
        for part in sentences(data):
            logit = self.bias + sum(filter(None, map(get, features(part))))
            if logit == self.bias:
                clean += none
            else:
                clean -= np.logaddexp(0, logit)
                if logit > 0:
                    found.append((start, start + len(part), float(1 / (1 + np.exp(-logit)))))
            start += len(part) + 1
        return float(-np.expm1(clean)), found


def _odds(clean: int, toxic: int, all_clean: int, all_toxic: int) -> float:
    """Log-odds of a word in toxic against clean documents; 0 unless it is three standard errors above 0."""
    odds = np.log((toxic + 0.5) / (all_toxic - toxic + 0.5)) - np.log((clean + 0.5) / (all_clean - clean + 0.5))
    return float(odds) if odds > 3 * np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5)) else 0.0


def fit(texts: list[bytes], toxic: np.ndarray, steps: int = 400, penalty: float = 0.003) -> SentenceModel:
    """Fits word weights by gradient steps on the noisy-or likelihood, held near their start by ``penalty``.

    Both labels weigh the same.  Only words that are clearly more frequent under the
    toxic label get a weight, and their log-odds are its start.  Without rows of both labels every text scores 0.
    """
    if not len(texts) or toxic.all() or not toxic.any():
        return SentenceModel(-50.0, {})
    bags = [[features(s) for s in sentences(t)] for t in texts]
    seen: dict[bytes, list[int]] = {}
    for bag, label in zip(bags, toxic.tolist()):
        for w in set().union(*bag):
            seen.setdefault(w, [0, 0])[label] += 1
    odds = {w: o for w, n in sorted(seen.items()) if (o := _odds(*n, (~toxic).sum(), toxic.sum()))}
    number = {w: i for i, w in enumerate(odds)}
    cells = [(number[w], k) for k, s in enumerate(s for bag in bags for s in bag) for w in s if w in number]
    word, sentence = np.array(cells, np.int64).reshape(-1, 2).T
    document = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
    y = toxic.astype(float)
    cost = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    start = np.array([*odds.values(), -8.0])
    now = start.copy()
    # Toxic documents without any telling word must not raise the bias, which all clean sentences share.
    hold = np.append(np.full(len(odds), penalty), 0.1)
    m, v = np.zeros(len(now)), np.zeros(len(now))
    for step in range(1, steps + 1):
        logit = now[-1] + np.bincount(sentence, now[word], len(document))
        p = 1 / (1 + np.exp(-logit))
        clean = np.bincount(document, -np.logaddexp(0, logit), len(bags))
        any_toxic = np.clip(-np.expm1(clean), 1e-9, 1)
        pull = cost * np.where(y > 0, -np.exp(clean) / any_toxic, 1.0)
        g = pull[document] * p
        grad = np.append(np.bincount(word, g[sentence], len(odds)), g.sum()) + hold * (now - start)
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad ** 2
        now -= 0.1 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
    return SentenceModel(float(now[-1]), dict(zip(odds, now[:-1].tolist())))


def train(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> SentenceModel:
    """Learns from rows of ``doc_id, text`` with a label in ``doc_id, toxic``, at most ``limit`` ids of each label.

    A hash of the id picks them.  Rows with a null text or label are left out
    and equal texts count once.
    """
    known = labels.where("doc_id is not null").select("doc_id", "toxic").distinct()
    picked = [known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit) for label in (0, 1)]
    # At most twice ``limit`` ids, small enough to broadcast.
    found = (documents.where("text is not null").select("doc_id", utf8("text"))
                      .join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id").select("text", "toxic").toPandas().drop_duplicates())
    return fit([bytes(t) for t in found["text"]], found["toxic"].to_numpy() == 1)


def score(documents: DataFrame, model: SentenceModel) -> DataFrame:
    """``doc_id, score, sentences`` for every row of ``doc_id, text``.

    ``sentences`` are the offending ones: ``start`` and ``length`` in characters
    and their own ``score``.  Null and empty texts have none and score as one
    sentence without words.
    """
    def characters(data: bytes, spans: list[tuple[int, int, float]]) -> list[dict]:
        out, at, before = [], 0, 0
        for a, b, s in spans:
            before += len(data[at:a].decode(errors="replace"))
            size = len(data[a:b].decode(errors="replace"))
            out.append({"start": before, "length": size, "score": s})
            before, at = before + size, b
        return out

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = [model.score(t) for t in pdf["text"]]
            yield pd.DataFrame({"doc_id": pdf["doc_id"].array, "score": [x[0] for x in found],
                                "sentences": [characters(t, x[1]) if x[1] else [] for t, x in zip(pdf["text"], found)]})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", utf8("text")).mapInPandas(
        apply, f"doc_id {kind}, score double, sentences array<struct<start:long,length:long,score:double>>")
