"""Document quality rules judged together with the record of the host.

Rule failures are counted per host, each host's failure rate is shrunk towards
the corpus by a beta prior fitted to all hosts, and hosts with a high shrunken
rate lose all their documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgrid.llm.text import rolling, stored, utf8

SYMBOLS = b"#*$%&|<>"
#: White space and the second to fourth bytes of UTF-8 characters.
_UNCOUNTED = b" \t\n\r\x0b\x0c" + bytes(range(0x80, 0xC0))
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def measures(data: bytes | None) -> tuple[int, int, int, int, int]:
    """``MEASURES`` of one text: words are runs without ASCII white space.

    Repeated lines are those with a word that equal an earlier line; repeated
    words are those inside five-word windows that occur at least twice.
    """
    if not data:
        return 0, 0, 0, 0, 0
    found = data.split()
    lines = [x for x in data.split(b"\n") if x and not x.isspace()]
    repeated = 0
    if len(found) > 5:
        windows = rolling(np.fromiter(map(hash, found), np.int64, len(found)).view(np.uint64), 5)
        _, back, counts = np.unique(windows, return_inverse=True, return_counts=True)
        if len(counts) < len(windows):
            inside = np.zeros(len(found) + 1, np.int64)
            starts = np.flatnonzero(counts[back] > 1)
            np.add.at(inside, starts, 1)
            np.add.at(inside, starts + 5, -1)
            repeated = int((np.cumsum(inside) > 0).sum())
    return (len(found), len(data.translate(None, _UNCOUNTED)), len(data) - len(data.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


def measure(documents: DataFrame) -> DataFrame:
    """``doc_id, host`` and the measures of every row of ``doc_id, text, source``; a null text has none of anything."""
    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = np.array([measures(t) for t in pdf["text"]], np.int64).reshape(-1, len(MEASURES))
            yield pd.concat([pdf[["doc_id", "host"]], pd.DataFrame(found, columns=MEASURES, index=pdf.index)], axis=1)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return (documents.select("doc_id", F.col("source").cast("string").alias("host"), utf8("text"))
                     .mapInPandas(apply, f"doc_id {kind}, host string, " + ", ".join(f"{x} long" for x in MEASURES)))


def host_verdicts(judged: DataFrame, limit: float = 0.5) -> DataFrame:
    """``host, n_docs, n_failed, failure_rate, host_kept`` from rows of ``host, failed``.

    The beta prior has the corpus's mean failure rate; its strength comes from
    how much more the hosts' rates vary than chance alone would have them.
    """
    hosts = stored(judged.where("host is not null").groupBy("host").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("failed").cast("long")).alias("n_failed")), "hosts")
    n, failed, k, squares = hosts.agg(F.sum("n_docs"), F.sum("n_failed"), F.count(F.lit(1)),
                                      F.sum(F.col("n_docs") * F.col("n_docs"))).first()
    mean = (failed or 0) / n if n else 0.0
    spread = hosts.agg(F.sum(F.col("n_docs") * F.pow(F.col("n_failed") / F.col("n_docs") - mean, 2))).first()[0] or 0.0
    chance = mean * (1 - mean)
    between = (spread - (k - 1) * chance) / (n - squares / n) if n and n > squares / n else 0.0
    strength = min(max(chance / between - 1, 1.0), 1e6) if between > 0 else 1e6
    rate = (F.col("n_failed") + mean * strength) / (F.col("n_docs") + strength)
    return hosts.withColumn("failure_rate", rate).withColumn("host_kept", rate <= limit)


def judge(documents: DataFrame, limit: float = 0.5) -> DataFrame:
    """Measures, ``base_failed``, ``host_failure_rate`` and ``kept`` for every document.

    A document fails the base rules with under 10 words or over a fifth of its
    words repeated; one with more symbols than a fifth of its words also counts
    against its host.  Documents without a host are judged alone.
    """
    base = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    noisy = 5 * F.col("n_symbols") > F.col("n_words")
    rows = stored(measure(documents).withColumn("base_failed", base).withColumn("failed", base | noisy), "measures")
    hosts = host_verdicts(rows, limit).select("host", F.col("failure_rate").alias("host_failure_rate"), "host_kept")
    return (rows.join(hosts, "host", "left")
                .withColumn("kept", ~F.col("base_failed") & F.coalesce("host_kept", F.lit(True)))
                .drop("host_kept", "failed"))
