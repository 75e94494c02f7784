"""Themes and sources: occurrences, counts, rankings and co-occurrence.

Rankings are global top-k cuts.  ``orderBy`` followed directly by ``limit``
plans as ``TakeOrderedAndProject``: each task keeps its own k best rows and
only those reach the final merge, so no global sort of the counts happens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from newsgrid.functions.parsing import theme_pieces

TOP_THEMES_K = 200
TOP_SOURCES_K = 100


def document_themes(documents: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per theme occurrence of each clean document row.

    Pieces are stripped of spaces and empty ones dropped; repeats in one list
    and repeated document rows both give repeated rows.
    """
    carry = keep if keep is not None else ["DocumentIdentifier"]
    return documents.select(*carry, F.explode(theme_pieces("Themes")).alias("Themes"))


def explode_theme_list(documents: DataFrame) -> DataFrame:
    """Every ';'-separated piece of each theme list as it stands: blanks, spaces and repeats kept."""
    return documents.select("DocumentIdentifier", F.explode(F.split("Themes", ";", -1)).alias("Themes"))


def theme_counts(documents: DataFrame) -> DataFrame:
    """Occurrences of every theme over all documents, unweighted by mentions."""
    return document_themes(documents, keep=[]).groupBy("Themes").agg(F.count(F.lit(1)).alias("count"))


def top_k(df: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` rows with the largest ``count``; ties go to the smaller key."""
    return df.orderBy(F.col("count").desc(), F.col(key).asc()).limit(k)


def top_themes(documents: DataFrame, k: int = TOP_THEMES_K) -> DataFrame:
    """The ``k`` most frequent themes of the period."""
    return top_k(theme_counts(documents), "Themes", k)


def source_counts(mentions: DataFrame) -> DataFrame:
    """Mentions per source, including one group for mentions without a source."""
    return mentions.groupBy("MentionSourceName").agg(F.count(F.lit(1)).alias("count"))


def top_sources(mentions: DataFrame, k: int = TOP_SOURCES_K) -> DataFrame:
    """The ``k`` sources with most mentions; the no-source group never ranks."""
    counts = mentions.where(F.col("MentionSourceName").isNotNull()).transform(source_counts)
    return top_k(counts, "MentionSourceName", k)


def keep_top(df: DataFrame, ranking: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is in a top-k ranking.

    The ranking is a top-k cut, so its size is bounded by k no matter how large
    the input grows; broadcasting it turns the filter into a map-side hash
    lookup with no shuffle of ``df``.
    """
    return df.join(F.broadcast(ranking.select(column)), column, "left_semi")


def theme_first_seen(documents: DataFrame) -> DataFrame:
    """First and last document day of each theme, and how many documents carry it."""
    occ = document_themes(documents, keep=["DocumentIdentifier", "DATE"])
    return occ.groupBy("Themes").agg(
        F.min("DATE").alias("first_day"),
        F.max("DATE").alias("last_day"),
        F.count_distinct("DocumentIdentifier").alias("documents"),
    )


def theme_monthly_top(documents: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent themes of each month by document date."""
    occ = (document_themes(documents.where(F.col("DATE").isNotNull()), keep=["DATE"])
           .select(F.trunc("DATE", "month").alias("month"), "Themes"))
    counts = occ.groupBy("month", "Themes").agg(F.count(F.lit(1)).alias("count"))
    return top_k_per_group(counts, "month", [F.col("count").desc(), F.col("Themes").asc()], "Themes", k) \
        .select("month", "rank", "Themes", "count")


def top_k_per_group(df: DataFrame, group: str, order: list, spread_key: str, k: int,
                    buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered from 1 in ``rank``.

    A group can hold any number of rows (every distinct theme of a month), so
    ranking it in one window partition would put the whole group in one task.
    Instead rows are first ranked within ``buckets`` hash slices of the group
    (by ``spread_key``), each slice keeps its own first k, and only those
    candidates, at most ``buckets * k`` per group, meet in the final ranking.
    The result is exact: a row in the group's first k is in its slice's first k.
    """
    slice_ = F.pmod(F.xxhash64(spread_key), F.lit(buckets))
    candidates = (df.withColumn("slice", slice_)
                    .withColumn("r", F.row_number().over(Window.partitionBy(group, "slice").orderBy(*order)))
                    .where(F.col("r") <= k).drop("slice", "r"))
    final = Window.partitionBy(group).orderBy(*order)
    return candidates.withColumn("rank", F.row_number().over(final).cast("int")).where(F.col("rank") <= k)


def _pairs(sorted_set: str):
    """Every unordered pair (a, b), a < b, of a sorted array of at least two distinct values."""
    return F.expr(
        f"flatten(transform(sequence(1, size({sorted_set}) - 1), i -> "
        f"transform(slice({sorted_set}, i + 1, size({sorted_set}) - i), "
        f"b -> named_struct('theme_a', element_at({sorted_set}, i), 'theme_b', b))))"
    )


def ranked_values(ranking: DataFrame, column: str) -> list:
    """The values of a top-k ranking, sorted; bounded by k, so safe to hold as literals."""
    return sorted(r[0] for r in ranking.select(column).collect())


def theme_cooccurrence(documents: DataFrame, ranking: DataFrame) -> DataFrame:
    """Documents in which two leading themes appear together.

    Each document row is reduced in place to its sorted set of distinct leading
    themes by a hash-based intersection with the ranking held as a literal
    array (at most k values), so no shuffle is needed to rebuild per-row sets.  The pairs one
    row can emit are bounded by the ranking size, not by the length of its
    theme list; the only shuffle is the final count per pair, combined map-side.
    """
    leading = F.array(*[F.lit(v) for v in ranked_values(ranking, "Themes")])
    sets = documents.select(F.array_sort(F.array_intersect(theme_pieces("Themes"), leading)).alias("s"))
    # A guard inside the projection rather than a filter: Catalyst would push a
    # filter on the derived set below it and normalise each theme list twice.
    pairs = sets.select(F.explode(F.when(F.size("s") >= 2, _pairs("s"))).alias("p"))
    return (pairs.groupBy(F.col("p.theme_a").alias("theme_a"), F.col("p.theme_b").alias("theme_b"))
                 .agg(F.count(F.lit(1)).alias("documents")))


def approx_top_themes(documents: DataFrame, share: float = 0.002) -> DataFrame:
    """Heavy-hitter themes holding at least ``share`` of all theme occurrences.

    Counts come from a partial (map-side combined) aggregation, so they are
    exact; the total is a scalar subquery over the same aggregated rows.
    """
    counts = theme_counts(documents)
    total = counts.agg(F.sum("count")).scalar()
    return (counts.where(F.col("count") >= F.lit(share) * total)
                  .select("Themes", F.col("count").alias("count_estimate")))
