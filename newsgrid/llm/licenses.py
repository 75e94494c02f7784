"""License scan by diagonal voting.

Hashes of all rolling word pairs and word fives of all documents are joined to
their positions in license templates: notices are looked up by pairs, whole
license texts by fives.  Each match votes for the diagonal (document position
less template position) on which the template would lie, and Spark counts the
votes.  Neighbouring diagonals are merged, so a few added or missing words do
not hide a license.  In a span with enough votes the words that tell licenses apart
have to be those of the template.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgrid.llm.jaccard import row_key
from newsgrid.llm.license_texts import NOTICES, PHRASES, TEXTS, Template
from newsgrid.llm.text import WordHashes, rolling, utf8, words

#: Words in a hashed run, for templates of few words and for whole texts of at least LONG words.
PAIR, FIVE, LONG = 2, 5, 40
#: Words whose runs go to Spark at once, or those of one longer text.
HASHED_WORDS = 100_000
SPAN = ("label", "exact", "first_word", "last_word", "share")
SPANS = "array<struct<label:string,exact:boolean,first_word:long,last_word:long,share:double>>"

#: Names of licenses, their variants and what they cover.  The words of a template's label tell it apart as well.
NAMES = frozenset(words(b"""
    apache mit bsd gnu gpl lgpl agpl mozilla mpl eclipse boost creative cc lesser library affero documentation
    attribution nc sa nd noncommercial commercial sharealike share alike noderivatives noderivs derivatives derivs
    software font unicode organization"""))


def _plain(w: bytes) -> str:
    """The word, a version such as ``v3`` as its number."""
    return (w[1:] if w[:1] == b"v" and w[1:].isdigit() else w).decode()


class Telling:
    """Tells which words tell a template's license apart: names, those of its label, and numbers if that has a version."""

    def __init__(self, templates: tuple[Template, ...]):
        self.labels = [set(map(_plain, words(t.label.encode()))) for t in templates]
        self.versioned = [any(map(str.isdigit, label)) for label in self.labels]
        self.names = {w.decode() for w in NAMES}
        self.all = self.names.union(*self.labels)
        self.wanted = [[w for w in map(_plain, words(t.text.encode())) if self.of(i, w)] for i, t in enumerate(templates)]

    def of(self, template: int, word: str) -> bool:
        return word in self.names or word in self.labels[template] or self.versioned[template] and word.isdigit()

    def found(self, text: list[bytes]) -> tuple[list[int], list[str]]:
        """Positions and words of a text that may tell any template apart."""
        found = [(i, w) for i, w in enumerate(map(_plain, text)) if w in self.all or w.isdigit()]
        return [i for i, _ in found], [w for _, w in found]

    def same_license(self, template: int, there: list[tuple[int, str]], first: int, last: int) -> bool:
        """Whether a span from ``first`` to ``last``, or on to the last telling words that fit, has just the template's telling words."""
        there, wanted = [(i, w) for i, w in there if self.of(template, w)], self.wanted[template]
        blocks = [b for b in SequenceMatcher(None, wanted, [w for _, w in there], autojunk=False).get_matching_blocks() if b.size]
        if blocks:
            first, last = min(first, there[blocks[0].b][0]), max(last, there[blocks[-1].b + blocks[-1].size - 1][0])
        return wanted == [w for i, w in there if first <= i <= last]


def run_hashes(known: WordHashes, found: list[bytes]) -> np.ndarray:
    """Hashes of all pairs of consecutive words, then of all fives."""
    h = known.of(found)
    return np.concatenate([rolling(h, PAIR), rolling(h, FIVE)]).view(np.int64)


def template_places(templates: tuple[Template, ...]) -> tuple[list[tuple[int, int, int]], list[tuple[int, int]]]:
    """``(hash, template, position)`` of every run that is looked up, and each template's length of runs and their number."""
    known, places, sizes = WordHashes(), [], []
    for number, t in enumerate(templates):
        found = words(t.text.encode())
        k = FIVE if len(found) >= LONG else PAIR
        own = rolling(known.of(found), k).view(np.int64).tolist()
        places += [(run, number, at) for at, run in enumerate(own)]
        sizes.append((k, len(own)))
    return places, sizes


def scan(documents: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES + TEXTS, slack: int = 3,
         coverage: float = 0.7) -> DataFrame:
    """``doc_id, n_words, spans`` for every row of ``doc_id, text``.

    A span has ``label, exact, first_word, last_word`` (word positions from 0)
    and ``share``, the part of the template's runs found on diagonals no more
    than ``slack`` apart.  Exact templates need all runs on one diagonal, others
    ``coverage`` of them; a notice then needs the same names, variant and version.
    Null and empty texts have no spans and repeated rows the same ones.

    Only the templates' runs, whose number does not depend on the documents, are
    sent to all tasks.  Only matches and telling words are shuffled, no texts.
    """
    spark, telling = documents.sparkSession, Telling(templates)
    places, sizes = template_places(templates)

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for pdf in batches:
            rows, size = [], 0
            for key, text in zip(pdf["row_key"], pdf["text"]):
                found = words(text)
                rows.append((key, max(len(found) - PAIR + 1, 0), run_hashes(known, found)))
                size += len(found)
                if size > HASHED_WORDS:
                    yield pd.DataFrame(rows, columns=["row_key", "pairs", "runs"])
                    rows, size = [], 0
            if rows:
                yield pd.DataFrame(rows, columns=["row_key", "pairs", "runs"])

    def tell(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts = pdf.pop("text").map(words, na_action=None)
            found = texts.map(telling.found)
            yield pdf.assign(n_words=texts.map(len).astype("int64"), places=found.map(lambda f: f[0]).astype(object), telling=found.map(lambda f: f[1]).astype(object))

    def spans(places: list[int], told: list[str], votes: list[dict]) -> list[dict]:
        groups, own = [], []
        for v in sorted(votes, key=lambda v: (v["template"], v["diagonal"])):
            last = groups[-1] if groups else None
            if last and last["template"] == v["template"] and not templates[v["template"]].exact and v["diagonal"] - last["high"] <= slack:
                last.update(high=v["diagonal"], n=last["n"] + v["n"], first=min(last["first"], v["first"]), last=max(last["last"], v["last"]))
            else:
                groups.append({**v, "low": v["diagonal"], "high": v["diagonal"]})
        for g in groups:
            number, first, last = g["template"], g["first"], g["last"]
            t, (k, size) = templates[number], sizes[number]
            share = min(g["n"] / size, 1.0)
            if t.exact:
                enough = g["n"] == size
            else:
                enough = share >= coverage and last - first < 2 * size + slack
                if enough and k == PAIR:
                    a, b = bisect_left(places, g["low"]), bisect_left(places, g["high"] + size + k - 1 + slack)
                    enough = telling.same_license(number, list(zip(places[a:b], told[a:b])), first, last + k - 1)
            if enough:
                own.append((t.label, t.exact, first, last + k - 1, share))
        return [dict(zip(SPAN, s)) for s in sorted(own)]

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = [[] if votes is None else spans(list(places), list(told), list(votes)) for places, told, votes in zip(pdf["places"], pdf["telling"], pdf["votes"])]
            yield pdf[["doc_id", "n_words"]].assign(spans=pd.Series(found, index=pdf.index, dtype=object))

    keyed = documents.select("doc_id", row_key().alias("row_key"), F.col("text").cast("string").alias("text"))
    runs = (keyed.select("row_key", utf8("text")).mapInPandas(hashes, "row_key long, pairs int, runs array<long>")
                 .select("row_key", "pairs", F.posexplode("runs").alias("place", "run")))
    table = spark.createDataFrame(pd.DataFrame(places, columns=["run", "template", "at"]), "run long, template int, at int")
    lengths = F.array(*(F.lit(k) for k, _ in sizes))
    in_pairs = F.col("place") < F.col("pairs")
    matches = (runs.join(F.broadcast(table), "run").where(in_pairs == (F.get(lengths, F.col("template")) == PAIR))
                   .select("row_key", "template", F.when(in_pairs, F.col("place")).otherwise(F.col("place") - F.col("pairs")).alias("position"), "at").distinct())
    votes = (matches.groupBy("row_key", "template", (F.col("position") - F.col("at")).alias("diagonal"))
                    .agg(F.count(F.lit(1)).alias("n"), F.min("position").alias("first"), F.max("position").alias("last")))
    needed = F.array(*(F.lit(float(size if t.exact else coverage * size)) for t, (_, size) in zip(templates, sizes)))
    enough = votes.groupBy("row_key", "template").agg(F.sum("n").alias("n"), F.collect_list(F.struct("template", "diagonal", "n", "first", "last")).alias("votes"))
    candidates = enough.where(F.col("n") >= F.get(needed, F.col("template"))).groupBy("row_key").agg(F.flatten(F.collect_list("votes")).alias("votes"))
    kind = documents.schema["doc_id"].dataType.simpleString()
    told = keyed.select("doc_id", "row_key", utf8("text")).mapInPandas(tell, f"doc_id {kind}, row_key long, n_words long, places array<int>, telling array<string>")
    return told.join(candidates, "row_key", "left").select("doc_id", "n_words", "places", "telling", "votes").mapInPandas(verify, f"doc_id {kind}, n_words long, spans {SPANS}")
