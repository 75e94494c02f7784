"""Theme tone over time, by source and in distribution, built on the fact table.

Windowed figures are computed from per-(theme, day) aggregates, never from
raw fact rows: after the daily aggregation a theme holds at most one row per
day, so a window partition stays small however hot the theme is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from newsgrid.operators.tone import tone_measures


def _day_number(c: str) -> Column:
    """Days since 1970-01-01, for calendar-day range frames."""
    return F.unix_date(F.col(c))


def _tone_sums(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: rows, tone sum and non-NULL tone count (re-aggregable partials)."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("MentionDocTone").alias("tone_sum"),
        F.count("MentionDocTone").alias("tone_n"),
    )


def theme_daily_rank(daily: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` leading themes of each day by mentions."""
    w = Window.partitionBy("MentionTimeDate").orderBy(F.col("count").desc(), F.col("Themes").asc())
    ranked = daily.where(F.col("MentionTimeDate").isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("MentionTimeDate", F.col("rank").cast("int"), "Themes", "count")


def theme_tone_rolling_7d(fact: DataFrame) -> DataFrame:
    """Seven-calendar-day rolling mentions and tone per theme, ending on each active day."""
    daily = _tone_sums(fact.where(F.col("MentionTimeDate").isNotNull()), ["Themes", "MentionTimeDate"])
    w = (Window.partitionBy("Themes").orderBy(_day_number("MentionTimeDate")).rangeBetween(-6, 0))
    return daily.select(
        "Themes", "MentionTimeDate",
        F.sum("n").over(w).alias("mentions7"),
        (F.sum("tone_sum").over(w) / F.sum("tone_n").over(w)).alias("AvgTone7"),
    )


def theme_tone_day_change(daily: DataFrame) -> DataFrame:
    """Each theme-day's tone against the theme's previous active day."""
    w = Window.partitionBy("Themes").orderBy("MentionTimeDate")
    d = daily.where(F.col("MentionTimeDate").isNotNull())
    return (d.select("Themes", "MentionTimeDate", "AvgTone",
                     F.lag("MentionTimeDate").over(w).alias("prev_day"),
                     F.lag("AvgTone").over(w).alias("prev_AvgTone"))
             .withColumn("change", F.col("AvgTone") - F.col("prev_AvgTone")))


def tone_anomaly_days(daily: DataFrame, baseline_days: int = 28, min_points: int = 7,
                      threshold: float = 3.0) -> DataFrame:
    """Theme-days whose tone is at least ``threshold`` sample deviations from the
    theme's own tone over the ``baseline_days`` calendar days before."""
    d = daily.where(F.col("MentionTimeDate").isNotNull() & F.col("AvgTone").isNotNull())
    w = (Window.partitionBy("Themes").orderBy(_day_number("MentionTimeDate"))
               .rangeBetween(-baseline_days, -1))
    scored = d.select(
        "Themes", "MentionTimeDate", "AvgTone",
        F.count("AvgTone").over(w).alias("points"),
        F.avg("AvgTone").over(w).alias("baseline_mean"),
        F.stddev_samp("AvgTone").over(w).alias("baseline_sd"),
    )
    scored = scored.where((F.col("points") >= min_points) & (F.col("baseline_sd") > 0))
    z = (F.col("AvgTone") - F.col("baseline_mean")) / F.col("baseline_sd")
    return (scored.withColumn("z", z).where(F.abs("z") >= threshold)
                  .select("Themes", "MentionTimeDate", "AvgTone", "baseline_mean", "baseline_sd", "z"))


def source_theme_share(fact: DataFrame) -> DataFrame:
    """Each source's mix of themes: rows per theme and share of the source's rows."""
    pairs = fact.groupBy("MentionSourceName", "Themes").agg(F.count(F.lit(1)).alias("count"))
    w = Window.partitionBy("MentionSourceName")
    return pairs.withColumn("share", F.col("count") / F.sum("count").over(w))


WEEKDAYS = ["mon", "tue", "wed", "thu", "fri", "sat", "sun"]


def theme_weekday_pivot(fact: DataFrame) -> DataFrame:
    """Fact rows per theme and weekday, one column per weekday (Monday first)."""
    dow = F.weekday("MentionTimeDate")  # 0 = Monday ... 6 = Sunday
    return (fact.where(F.col("MentionTimeDate").isNotNull())
                .groupBy("Themes")
                .agg(*[F.count_if(dow == i).alias(name) for i, name in enumerate(WEEKDAYS)]))


def tone_rollup(fact: DataFrame) -> DataFrame:
    """Counts and tone at theme-and-source, theme, and overall level in one pass."""
    agg = fact.rollup("Themes", "MentionSourceName").agg(*tone_measures(), F.grouping_id().alias("gid"))
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2).cast("int")
    return agg.select("Themes", "MentionSourceName", level.alias("level"), "count", "AvgTone")


def source_tone_bias(fact: DataFrame) -> DataFrame:
    """How far each source's tone on a theme lies from all sources' tone on it."""
    pairs = _tone_sums(fact, ["MentionSourceName", "Themes"])
    w = Window.partitionBy("Themes")
    out = pairs.select(
        "MentionSourceName", "Themes", F.col("n").alias("count"),
        (F.col("tone_sum") / F.col("tone_n")).alias("AvgTone"),
        (F.sum("tone_sum").over(w) / F.sum("tone_n").over(w)).alias("theme_AvgTone"),
    )
    return (out.where(F.col("AvgTone").isNotNull())
               .withColumn("bias", F.col("AvgTone") - F.col("theme_AvgTone")))


def approx_tone_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th tone percentiles per theme (bounded-memory sketch)."""
    q = F.percentile_approx("MentionDocTone", [0.1, 0.5, 0.9], accuracy)
    return (fact.where(F.col("MentionDocTone").isNotNull())
                .groupBy("Themes")
                .agg(F.count(F.lit(1)).alias("tones"), q.alias("q"))
                .select("Themes", "tones", F.col("q")[0].alias("p10"),
                        F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")))


def theme_momentum(fact: DataFrame, k: int = 50) -> DataFrame:
    """Themes whose last-week daily rate most exceeds that of the four weeks before.

    Fact rows are first counted per theme and day; the latest day is a scalar
    subquery over those counts, so both read the same shuffle, which Spark
    computes once and reuses.
    """
    daily = (fact.where(F.col("MentionTimeDate").isNotNull())
                 .groupBy("Themes", "MentionTimeDate").agg(F.count(F.lit(1)).alias("n")))
    last = daily.agg(F.max("MentionTimeDate")).scalar()
    age = F.datediff(last, F.col("MentionTimeDate"))
    counts = daily.groupBy("Themes").agg(
        F.coalesce(F.sum(F.when(age.between(0, 6), F.col("n"))), F.lit(0)).cast("bigint").alias("recent"),
        F.coalesce(F.sum(F.when(age.between(7, 34), F.col("n"))), F.lit(0)).cast("bigint").alias("base"),
    ).where(F.col("base") >= 1)
    scored = counts.withColumn("momentum", F.col("recent") * 4 / F.col("base"))
    return scored.orderBy(F.col("momentum").desc(), F.col("Themes").asc()).limit(k)


def iso_week_start(c: str) -> Column:
    """The Monday that starts the ISO week containing a date."""
    return F.date_sub(F.col(c), F.weekday(F.col(c)))


def period_start(c: str, grain: str) -> Column:
    """The first day of the day, ISO week (Monday) or month containing a date."""
    if grain == "day":
        return F.col(c)
    if grain == "week":
        return iso_week_start(c)
    if grain == "month":
        return F.trunc(F.col(c), "month")
    raise ValueError(f"grain must be day, week or month, not {grain!r}")


def theme_tone_trend(fact: DataFrame, grain: str = "week", themes: list[str] | None = None,
                     start=None, end=None) -> DataFrame:
    """Mentions and tone of each theme by source per day, week or month.

    ``themes`` keeps only the named themes; ``start`` and ``end`` bound the
    mention day (inclusive).  Both filters apply before the aggregation, so
    they reach the scan of the fact table when it is stored.
    """
    rows = fact.where(F.col("MentionTimeDate").isNotNull())
    if themes is not None:
        rows = rows.where(F.col("Themes").isin(list(themes)))
    if start is not None:
        rows = rows.where(F.col("MentionTimeDate") >= F.lit(start))
    if end is not None:
        rows = rows.where(F.col("MentionTimeDate") <= F.lit(end))
    return (rows.withColumn("period", period_start("MentionTimeDate", grain))
                .groupBy("Themes", "period", "MentionSourceName").agg(*tone_measures()))


def tone_distribution(fact: DataFrame, width: float = 1.0) -> DataFrame:
    """Histogram of mention tone per theme; NULL tones left out, nothing clamped."""
    steps = F.col("MentionDocTone") / F.lit(width)
    # From 2^53 on every double is whole already, and may be too large for floor's result.
    whole = F.when(F.abs(steps) < 2.0 ** 53, F.floor(steps).cast("double")).otherwise(steps)
    bin_start = whole * F.lit(width)
    return (fact.where(F.col("MentionDocTone").isNotNull())
                .groupBy("Themes", bin_start.alias("bin_start"))
                .agg(F.count(F.lit(1)).alias("count")))


__all__ = [
    "theme_daily_rank", "theme_tone_rolling_7d", "theme_tone_day_change",
    "tone_anomaly_days", "source_theme_share", "theme_weekday_pivot", "tone_rollup",
    "source_tone_bias", "approx_tone_quantiles", "theme_momentum", "theme_tone_trend",
    "tone_distribution",
]


def theme_tone_drivers(fact: DataFrame) -> DataFrame:
    """How much each source moved a theme's weekly mean tone away from that of the week before.

    A source moves the mean by what it reports now and by what it no longer
    reports: its share of this week's distance from last week's mean, less its
    share of last week's (which sums to nothing over all sources).  A theme's
    contributions of a week therefore add up to the change.  Each source's week
    counts twice, as the present and as the past of the next one, so no join
    of a week with its predecessor is needed; a theme's week holds at most one
    row per leading source.
    """
    days = fact.where(F.col("MentionTimeDate").isNotNull() & F.col("MentionDocTone").isNotNull())
    weekly = (days.groupBy("Themes", F.trunc("MentionTimeDate", "week").alias("week"), "MentionSourceName")
                  .agg(F.count(F.lit(1)).alias("n"), F.sum("MentionDocTone").alias("tones")))
    none = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("tones"))
    own = F.struct("n", "tones")
    roles = F.array(F.struct(F.col("week"), own.alias("now"), none.alias("before")),
                    F.struct(F.date_add("week", 7).alias("week"), none.alias("now"), own.alias("before")))
    both = (weekly.select("Themes", "MentionSourceName", F.explode(roles).alias("r"))
                  .groupBy("Themes", F.col("r.week").alias("week"), "MentionSourceName")
                  .agg(F.sum("r.now.n").alias("mentions"), F.sum("r.now.tones").alias("tones"),
                       F.sum("r.before.n").alias("old_mentions"), F.sum("r.before.tones").alias("old_tones")))
    theme_week = Window.partitionBy("Themes", "week")
    totals = {f"all_{c}": F.sum(c).over(theme_week) for c in ("mentions", "tones", "old_mentions", "old_tones")}
    past = F.col("all_old_tones") / F.col("all_old_mentions")
    moved = ((F.col("tones") - past * F.col("mentions")) / F.col("all_mentions")
             - (F.col("old_tones") - past * F.col("old_mentions")) / F.col("all_old_mentions"))
    return (both.withColumns(totals).where("all_mentions > 0 AND all_old_mentions > 0")
                .select("Themes", "week", "MentionSourceName", "mentions",
                        F.round(F.col("all_tones") / F.col("all_mentions") - past, 9).alias("change"),
                        F.round(moved, 9).alias("contribution")))
