"""Serving-table rules: conform rows to the table's types, count rule breaks,
audit a stored table and merge new figures into it.

The serving table for theme and day keeps text up to 45 characters, a
midnight date-time, a 32-bit count and tone as decimal(9,6), unique on
(theme, day).  Nothing is truncated: rows that would break a rule are counted
so a load can be stopped before it starts, because a JDBC append is not
atomic across partitions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgrid.schemas import SERVING_THEME_MAX_CHARS, SERVING_TONE_TYPE

KEY = ["Themes", "MentionTimeDate"]


def conform_columns(theme_column: str = "Themes") -> list[Column]:
    return [
        F.col("Themes").alias(theme_column),
        F.col("MentionTimeDate").cast("timestamp_ntz").alias("MentionTimeDate"),
        F.col("count").try_cast("int").alias("count"),
        F.col("AvgTone").try_cast(SERVING_TONE_TYPE).alias("AvgTone"),
    ]


def serving_conform(daily: DataFrame, theme_column: str = "Themes") -> DataFrame:
    """Theme-day tone rows shaped to the serving table's columns and types."""
    return daily.select(*conform_columns(theme_column))


def serving_conform_source(daily: DataFrame, theme_column: str = "Themes") -> DataFrame:
    """Theme-source-day rows shaped for the second serving table (with its theme column name)."""
    return daily.select(*conform_columns(theme_column), "MentionSourceName")


def _rules(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """One row per rule with the number of rows breaking it, all rules always present."""
    counts = df.agg(*[F.count_if(cond).alias(name) for name, cond in rules.items()])
    stacked = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("violations")) for n in rules])
    return counts.select(F.explode(stacked).alias("r")).select("r.rule", "r.violations")


def _duplicate_key_rows(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose key (NULL equal to NULL) occurs more than once; every such row counts."""
    per_key = df.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    total = per_key.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint")
                        .alias("violations"))
    return total.select(F.lit("duplicate_key").alias("rule"), "violations")


def serving_violations(daily: DataFrame) -> DataFrame:
    """Rows of the conformed theme-day table that would break the serving rules."""
    rows = daily.select(*conform_columns(), F.col("AvgTone").alias("source_tone"))
    rules = {
        "themes_null": F.col("Themes").isNull(),
        "themes_too_long": F.char_length("Themes") > SERVING_THEME_MAX_CHARS,
        "count_invalid": F.col("count").isNull(),
        "tone_invalid": F.col("AvgTone").isNull() & F.col("source_tone").isNotNull(),
    }
    return _rules(rows, rules).unionByName(_duplicate_key_rows(rows, KEY))


def serving_table_audit(stored: DataFrame) -> DataFrame:
    """A stored serving table checked against its own rules."""
    rules = {
        "themes_null": F.col("Themes").isNull(),
        "themes_too_long": F.char_length("Themes") > SERVING_THEME_MAX_CHARS,
        "count_invalid": F.col("count").isNull() | (F.col("count") < 0),
    }
    copies = stored.groupBy(*stored.columns).agg(F.count(F.lit(1)).alias("n"))
    repeats = copies.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("violations"))
    exact = repeats.select(F.lit("exact_repeat").alias("rule"), "violations")
    parts = [_rules(stored, rules), exact, _duplicate_key_rows(stored, KEY)]
    return reduce(DataFrame.unionByName, parts)


def utc_wall_clock(c: str, session_tz: str) -> Column:
    """A zoned timestamp as its UTC wall-clock time, whatever the session time zone."""
    return F.convert_timezone(F.lit(session_tz), F.lit("UTC"), F.col(c).cast("timestamp_ntz"))


def stored_serving_rows(stored: DataFrame, session_tz: str) -> DataFrame:
    """A stored serving table in merge shape: day as UTC wall-clock, serving types."""
    return stored.select(
        "Themes", utc_wall_clock("MentionTimeDate", session_tz).alias("MentionTimeDate"),
        F.col("count").cast("int").alias("count"), F.col("AvgTone").cast(SERVING_TONE_TYPE).alias("AvgTone"),
        "loaded_at",
    )


def serving_upsert(new_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """Merge new theme-day figures into stored serving rows, one row per key.

    ``stored`` is in merge shape (see ``stored_serving_rows``).  A key present
    among the new rows takes the new row.  Otherwise the stored row with the
    latest ``loaded_at`` wins, ties to the larger count, then the larger tone
    with NULL lowest.  The stored side is reduced per key with a
    partial-aggregatable ``max``; the anti-join on the key is NULL-safe.
    """
    best = (stored.groupBy(*KEY).agg(F.max(F.struct("loaded_at", "count", "AvgTone")).alias("b"))
                  .select(*KEY, F.col("b.count").alias("count"), F.col("b.AvgTone").alias("AvgTone")))
    n = new_rows.select(*KEY, "count", "AvgTone")
    new_keys = n.select(*KEY)
    kept = best.join(new_keys, [best[k].eqNullSafe(new_keys[k]) for k in KEY], "left_anti")
    return (n.withColumn("origin", F.lit("new"))
             .unionByName(kept.withColumn("origin", F.lit("stored"))))
