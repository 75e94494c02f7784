"""Data-quality and operations reports over the raw feeds and the load log.

All three feeds share the ``(source_file, line)`` shape, so reports that span
feeds union them with a feed label and run one aggregation over the union
instead of one job per feed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgrid.functions.parsing import (
    compact_date, field, parse_double, parse_int, parse_long, split_fields, stamp_date,
)
from newsgrid.schemas import EVENT_FIELDS, FEED_FIELDS, GKG_FIELDS, MENTION_FIELDS

FEEDS = ["mentions", "gkg", "events"]

# Kept columns per feed: (column, field position, parser or None for text).
KEPT_COLUMNS = {
    "mentions": [
        ("GLOBALEVENTID", MENTION_FIELDS.index("GLOBALEVENTID"), parse_long),
        ("MentionIdentifier", MENTION_FIELDS.index("MentionIdentifier"), None),
        ("MentionTimeDate", MENTION_FIELDS.index("MentionTimeDate"), stamp_date),
        ("MentionSourceName", MENTION_FIELDS.index("MentionSourceName"), None),
        ("MentionDocTone", MENTION_FIELDS.index("MentionDocTone"), parse_double),
    ],
    "gkg": [
        ("DocumentIdentifier", GKG_FIELDS.index("DocumentIdentifier"), None),
        ("DATE", GKG_FIELDS.index("DATE"), stamp_date),
        ("SourceCommonName", GKG_FIELDS.index("SourceCommonName"), None),
        ("Themes", GKG_FIELDS.index("Themes"), None),
    ],
    "events": [
        ("GLOBALEVENTID", EVENT_FIELDS.index("GLOBALEVENTID"), parse_long),
        ("SQLDATE", EVENT_FIELDS.index("SQLDATE"), compact_date),
        ("Actor1Name", EVENT_FIELDS.index("Actor1Name"), None),
        ("Actor2Name", EVENT_FIELDS.index("Actor2Name"), None),
        ("EventRootCode", EVENT_FIELDS.index("EventRootCode"), None),
        ("GoldsteinScale", EVENT_FIELDS.index("GoldsteinScale"), parse_double),
        ("NumMentions", EVENT_FIELDS.index("NumMentions"), parse_int),
        ("AvgTone", EVENT_FIELDS.index("AvgTone"), parse_double),
        ("ActionGeo_FullName", EVENT_FIELDS.index("ActionGeo_FullName"), None),
        ("ActionGeo_Lat", EVENT_FIELDS.index("ActionGeo_Lat"), parse_double),
        ("ActionGeo_Long", EVENT_FIELDS.index("ActionGeo_Long"), parse_double),
    ],
}


def labelled_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """The feeds as one table of ``(feed, source_file, line)``."""
    parts = [df.select(F.lit(name).alias("feed"), "source_file", "line") for name, df in feeds.items()]
    return reduce(DataFrame.unionByName, parts)


def feed_quality(feed: DataFrame, feed_name: str) -> DataFrame:
    """Missing and malformed values per kept column of one feed, in one pass."""
    f = F.col("f")
    rows = feed.where(F.col("line") != "").select(split_fields("line").alias("f"))
    aggs: list[Column] = [F.count(F.lit(1)).alias("rows")]
    for name, pos, parser in KEPT_COLUMNS[feed_name]:
        value = field(f, pos)
        aggs.append(F.count_if(value.isNull()).alias(f"missing_{name}"))
        bad = value.isNotNull() & parser(value).isNull() if parser else F.lit(False)
        aggs.append(F.count_if(bad).alias(f"malformed_{name}"))
    totals = rows.agg(*aggs)
    stacked = [
        F.struct(F.lit(name).alias("column"), F.col(f"missing_{name}").alias("missing"),
                 F.col(f"malformed_{name}").alias("malformed"))
        for name, _, _ in KEPT_COLUMNS[feed_name]
    ]
    return (totals.select("rows", F.explode(F.array(*stacked)).alias("c"))
                  .select(F.lit(feed_name).alias("feed"), F.col("c.column").alias("column"),
                          "rows", F.col("c.missing").alias("missing"), F.col("c.malformed").alias("malformed")))


def feed_quality_report(feeds: dict[str, DataFrame]) -> DataFrame:
    """Quality rows for every feed given, keyed by feed and column."""
    return reduce(DataFrame.unionByName, [feed_quality(df, name) for name, df in feeds.items()])


# Key field of each feed and whether it must parse as a whole number.
_KEY_FIELD = {"mentions": (0, True), "gkg": (GKG_FIELDS.index("DocumentIdentifier"), False), "events": (0, True)}


def reject_reason(feed_name: str) -> Column:
    """Why a raw line cannot be trusted, NULL when it passes; first match wins.

    Expects the line's pieces in column ``f`` (see ``quarantine_lines``)."""
    line = F.col("line")
    pieces = F.col("f")
    pos, numeric = _KEY_FIELD[feed_name]
    key = field(pieces, pos)
    bad_key = key.isNull()
    if numeric:
        bad_key = bad_key | parse_long(key).isNull()
    return (F.when(line == "", "empty")
             .when(F.size(pieces) != len(FEED_FIELDS[feed_name]), "field_count")
             .when(bad_key, "bad_key"))


def quarantine_lines(feeds: dict[str, DataFrame]) -> DataFrame:
    """Rejected raw lines with their reason, repeats kept, across all feeds."""
    parts = [df.select("source_file", "line", split_fields("line").alias("f"))
               .select(F.lit(name).alias("feed"), "source_file", "line", reject_reason(name).alias("reason"))
             for name, df in feeds.items()]
    return reduce(DataFrame.unionByName, parts).where(F.col("reason").isNotNull())


def lines_per_file(feeds: dict[str, DataFrame]) -> DataFrame:
    """Non-empty lines per (feed, source_file), repeats counted."""
    return (labelled_feeds(feeds).where(F.col("line") != "")
                                 .groupBy("feed", "source_file").agg(F.count(F.lit(1)).alias("lines")))


def load_log_reconcile(load_log: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Finished loads whose logged line count disagrees with the lines delivered."""
    finished = load_log.where(F.col("finished_at").isNotNull())
    last = (finished.groupBy("feed", "source_file")
                    .agg(F.max(F.struct("finished_at", "attempt_id", "line_count")).alias("a"))
                    .select("feed", "source_file", F.col("a.line_count").alias("logged"),
                            F.col("a.attempt_id").alias("attempt_id")))
    joined = last.join(lines_per_file(feeds), ["feed", "source_file"], "left")
    actual = F.coalesce(F.col("lines"), F.lit(0).cast("bigint"))
    return (joined.select("feed", "source_file", F.col("logged").cast("bigint").alias("logged"),
                          actual.alias("actual"), "attempt_id")
                  .where(F.col("logged").isNull() | (F.col("logged") != F.col("actual"))))


def daily_coverage(feeds: dict[str, DataFrame]) -> DataFrame:
    """Non-empty lines per feed per batch day (from the file name), zero-filled."""
    day = compact_date(F.substring("source_file", 1, 8))
    rows = labelled_feeds(feeds).select(day.alias("day"), F.when(F.col("line") != "", F.col("feed")).alias("feed"))
    return (rows.where(F.col("day").isNotNull()).groupBy("day")
                .agg(F.count_if(F.col("feed") == "mentions").alias("mention_lines"),
                     F.count_if(F.col("feed") == "gkg").alias("gkg_lines"),
                     F.count_if(F.col("feed") == "events").alias("event_lines")))


def pending_files(load_log: DataFrame, feeds: dict[str, DataFrame]) -> DataFrame:
    """Files present in a feed that no finished log entry covers, with their line counts."""
    done = (load_log.where(F.col("finished_at").isNotNull()).select("feed", "source_file").distinct())
    present = (labelled_feeds(feeds).groupBy("feed", "source_file")
                                    .agg(F.count_if(F.col("line") != "").alias("lines")))
    return present.join(done, ["feed", "source_file"], "left_anti")
