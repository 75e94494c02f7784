"""Coverage of organisations: how much is written about each, in what tone and on which theme."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from newsgrid.functions.parsing import field, normalize_themes, parse_double, split_fields, stamp_date, theme_pieces
from newsgrid.schemas import GKG_FIELDS


def organization_mentions(lines: DataFrame) -> DataFrame:
    """Each dated document line with its distinct organisations, tone and distinct themes."""
    def raw(name: str):
        return field(F.col("f"), GKG_FIELDS.index(name))

    none = F.array().cast("array<string>")
    return (lines.select(split_fields("line").alias("f"))
                 .select(stamp_date(raw("DATE")).alias("day"),
                         F.array_distinct(theme_pieces(raw("Organizations"))).alias("organizations"),
                         parse_double(F.substring_index(raw("V2Tone"), ",", 1)).alias("tone"),
                         F.coalesce(F.array_distinct(theme_pieces(normalize_themes(raw("Themes")))), none).alias("themes"))
                 .where(F.col("day").isNotNull()))


def organization_weekly_brief(lines: DataFrame) -> DataFrame:
    """Documents, average tone, its change from the week before and the leading theme per organisation and week.

    ``lines`` holds one raw line per document.  Each document counts once per
    organisation under no theme, which carries its tone, and once under each
    of its themes, so one aggregation yields all figures.  Weeks start on Monday.
    """
    theme = F.explode(F.concat("themes", F.array(F.lit(None).cast("string")))).alias("theme")
    rows = (organization_mentions(lines)
            .select(F.explode("organizations").alias("organization"), F.trunc("day", "week").alias("week"), "tone", "themes")
            .select("organization", "week", "tone", theme))
    counts = rows.groupBy("organization", "week", "theme").agg(F.count(F.lit(1)).alias("n"), F.avg("tone").alias("tone"))
    whole = F.col("theme").isNull()
    weeks = counts.groupBy("organization", "week").agg(
        F.max(F.when(whole, F.col("n"))).alias("documents"),
        F.max(F.when(whole, F.col("tone"))).alias("AvgTone"),
        F.min(F.when(~whole, F.struct((-F.col("n")).alias("n"), "theme"))).alias("top"))
    order = Window.partitionBy("organization").orderBy("week")
    last = F.when(F.lag("week").over(order) == F.date_sub("week", 7), F.lag("AvgTone").over(order))
    return weeks.select("organization", "week", "documents", "AvgTone", (F.col("AvgTone") - last).alias("change"),
                        F.col("top.theme").alias("top_theme"))
