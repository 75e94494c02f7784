"""Cleaning: raw feed lines to typed mentions, documents and events.

Each cleaner is one narrow projection over the feed, so ingestion is a single
map stage with no shuffle: scan, split once per line, pick and type the kept
fields.  Empty lines give no row; every other line gives exactly one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgrid.functions.parsing import (
    compact_date, field, normalize_themes, parse_double, parse_int, parse_long,
    parse_stamp, split_fields, stamp_date,
)
from newsgrid.schemas import EVENT_FIELDS, GKG_FIELDS, MENTION_FIELDS

_M = {n: i for i, n in enumerate(MENTION_FIELDS)}
_G = {n: i for i, n in enumerate(GKG_FIELDS)}
_E = {n: i for i, n in enumerate(EVENT_FIELDS)}


def _split(feed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Non-empty lines with their pieces in ``f``; ``keep`` carries other feed columns along."""
    extra = [F.col(c) for c in (keep or [])]
    return feed.where(F.col("line") != "").select(*extra, split_fields("line").alias("f"))


def named_fields(feed: DataFrame, names: list[str]) -> DataFrame:
    """Each non-empty line as text fields named by position; missing or empty pieces are NULL."""
    f = F.col("f")
    return _split(feed).select(*[field(f, i).alias(n) for i, n in enumerate(names)])


def mention_columns(f: Column) -> list[Column]:
    return [
        parse_long(field(f, _M["GLOBALEVENTID"])).alias("GLOBALEVENTID"),
        field(f, _M["MentionIdentifier"]).alias("MentionIdentifier"),
        stamp_date(field(f, _M["MentionTimeDate"])).alias("MentionTimeDate"),
        field(f, _M["MentionSourceName"]).alias("MentionSourceName"),
        parse_double(field(f, _M["MentionDocTone"])).alias("MentionDocTone"),
    ]


def clean_mentions(feed: DataFrame) -> DataFrame:
    """Typed five-column mentions table from raw mention lines."""
    return _split(feed).select(*mention_columns(F.col("f")))


def mentions_with_time(feed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Clean mentions plus ``mention_time``, the full UTC mention timestamp."""
    f = F.col("f")
    return _split(feed, keep).select(
        *[F.col(c) for c in (keep or [])],
        *mention_columns(f),
        parse_stamp(field(f, _M["MentionTimeDate"])).alias("mention_time"),
    )


def gkg_columns(f: Column) -> list[Column]:
    return [
        field(f, _G["DocumentIdentifier"]).alias("DocumentIdentifier"),
        stamp_date(field(f, _G["DATE"])).alias("DATE"),
        field(f, _G["SourceCommonName"]).alias("SourceCommonName"),
        normalize_themes(field(f, _G["Themes"])).alias("Themes"),
    ]


def clean_gkg(feed: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Four-column documents table with normalised theme lists, after the feed columns named in ``keep``."""
    return _split(feed, keep).select(*(keep or []), *gkg_columns(F.col("f")))


def event_columns(f: Column) -> list[Column]:
    return [
        parse_long(field(f, _E["GLOBALEVENTID"])).alias("GLOBALEVENTID"),
        compact_date(field(f, _E["SQLDATE"])).alias("SQLDATE"),
        field(f, _E["Actor1Name"]).alias("Actor1Name"),
        field(f, _E["Actor2Name"]).alias("Actor2Name"),
        field(f, _E["EventRootCode"]).alias("EventRootCode"),
        parse_double(field(f, _E["GoldsteinScale"])).alias("GoldsteinScale"),
        parse_int(field(f, _E["NumMentions"])).alias("NumMentions"),
        parse_double(field(f, _E["AvgTone"])).alias("AvgTone"),
        field(f, _E["ActionGeo_FullName"]).alias("ActionGeo_FullName"),
        parse_double(field(f, _E["ActionGeo_Lat"])).alias("ActionGeo_Lat"),
        parse_double(field(f, _E["ActionGeo_Long"])).alias("ActionGeo_Long"),
    ]


def clean_events(feed: DataFrame) -> DataFrame:
    """Typed eleven-column events table; re-exported events stay separate rows."""
    return _split(feed).select(*event_columns(F.col("f")))


def latest_lines(feed: DataFrame, key: Column, stamp: Column) -> DataFrame:
    """The raw line of each non-NULL ``key`` with the latest ``stamp`` (NULL loses), ties to the greatest line.

    ``key`` and ``stamp`` are built on the line's pieces ``f``.  Only they and
    the line are shuffled; the other fields are parsed from the winning lines.
    """
    rows = _split(feed, ["line"]).select(key.alias("key"), F.struct(stamp.alias("stamp"), "line").alias("version"))
    best = rows.where(F.col("key").isNotNull()).groupBy("key").agg(F.max("version").alias("best"))
    return best.select("best.line")


def latest_event_lines(feed: DataFrame) -> DataFrame:
    """The raw line of each event's most recent export.

    Serves a fresh feed as well as stored lines together with new ones.
    """
    f = F.col("f")
    return latest_lines(feed, parse_long(field(f, _E["GLOBALEVENTID"])), parse_stamp(field(f, _E["DATEADDED"])))


def events_with_stamp(lines: DataFrame) -> DataFrame:
    """Clean events plus ``DATEADDED`` (UTC timestamp)."""
    f = F.col("f")
    return _split(lines).select(*event_columns(f), parse_stamp(field(f, _E["DATEADDED"])).alias("DATEADDED"))


def latest_events(feed: DataFrame) -> DataFrame:
    """Current state of each event: its most recent export."""
    return events_with_stamp(latest_event_lines(feed))


def latest_document_lines(feed: DataFrame) -> DataFrame:
    """The raw line of each document's latest crawl."""
    f = F.col("f")
    return latest_lines(feed, field(f, _G["DocumentIdentifier"]), parse_stamp(field(f, _G["DATE"])))


def distinct_documents(feed: DataFrame) -> DataFrame:
    """One current record per document: the latest crawl wins."""
    return clean_gkg(latest_document_lines(feed))


def dedup_mentions(mentions: DataFrame) -> DataFrame:
    """Each distinct mention record once; NULLs compare equal."""
    return mentions.distinct()
