"""Layouts of the raw feeds and schemas of the clean and serving tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Field names of a raw mention line, in position order (15 fields).
MENTION_FIELDS = [
    "GLOBALEVENTID", "EventTimeDate", "MentionTimeDate", "MentionType",
    "MentionSourceName", "MentionIdentifier", "SentenceID", "Actor1CharOffset",
    "Actor2CharOffset", "ActionCharOffset", "InRawText", "Confidence",
    "MentionDocLen", "MentionDocTone", "MentionDocTranslationInfo",
]

# Field names of a raw document (gkg) line, in position order (26 fields).
GKG_FIELDS = [
    "GKGRECORDID", "DATE", "SourceCollectionIdentifier", "SourceCommonName",
    "DocumentIdentifier", "Counts", "V2Counts", "Themes", "V2Themes",
    "Locations", "V2Locations", "Persons", "V2Persons", "Organizations",
    "V2Organizations", "V2Tone", "Dates", "GCAM", "SharingImage", "RelatedImages",
    "SocialImageEmbeds", "SocialVideoEmbeds", "Quotations", "AllNames", "Amounts",
    "TranslationInfo",
]

_ACTOR_SUFFIXES = [
    "Code", "Name", "CountryCode", "KnownGroupCode", "EthnicCode",
    "Religion1Code", "Religion2Code", "Type1Code", "Type2Code", "Type3Code",
]
_GEO_SUFFIXES = [
    "Type", "FullName", "CountryCode", "ADM1Code", "ADM2Code", "Lat", "Long", "FeatureID",
]

# Field names of a raw event line, in position order (61 fields).
EVENT_FIELDS = (
    ["GLOBALEVENTID", "SQLDATE", "MonthYear", "Year", "FractionDate"]
    + ["Actor1" + s for s in _ACTOR_SUFFIXES]
    + ["Actor2" + s for s in _ACTOR_SUFFIXES]
    + ["IsRootEvent", "EventCode", "EventBaseCode", "EventRootCode", "QuadClass",
       "GoldsteinScale", "NumMentions", "NumSources", "NumArticles", "AvgTone"]
    + ["Actor1Geo_" + s for s in _GEO_SUFFIXES]
    + ["Actor2Geo_" + s for s in _GEO_SUFFIXES]
    + ["ActionGeo_" + s for s in _GEO_SUFFIXES]
    + ["DATEADDED", "SOURCEURL"]
)

FEED_FIELDS = {"mentions": MENTION_FIELDS, "gkg": GKG_FIELDS, "events": EVENT_FIELDS}

# Name of each feed as the load log writes it, keyed by the feed table name.
FEED_TABLES = {"mentions": "mention_feed", "gkg": "gkg_feed", "events": "event_feed"}

# How the names of a feed's delivered files end, before ``.csv``.
FEED_SUFFIXES = {"mention_feed": "mentions", "gkg_feed": "gkg", "event_feed": "export"}


MENTIONS_SCHEMA = T.StructType([
    T.StructField("GLOBALEVENTID", T.LongType()),
    T.StructField("MentionIdentifier", T.StringType()),
    T.StructField("MentionTimeDate", T.DateType()),
    T.StructField("MentionSourceName", T.StringType()),
    T.StructField("MentionDocTone", T.DoubleType()),
])

GKG_SCHEMA = T.StructType([
    T.StructField("DocumentIdentifier", T.StringType()),
    T.StructField("DATE", T.DateType()),
    T.StructField("SourceCommonName", T.StringType()),
    T.StructField("Themes", T.StringType()),
])

EVENTS_SCHEMA = T.StructType([
    T.StructField("GLOBALEVENTID", T.LongType()),
    T.StructField("SQLDATE", T.DateType()),
    T.StructField("Actor1Name", T.StringType()),
    T.StructField("Actor2Name", T.StringType()),
    T.StructField("EventRootCode", T.StringType()),
    T.StructField("GoldsteinScale", T.DoubleType()),
    T.StructField("NumMentions", T.IntegerType()),
    T.StructField("AvgTone", T.DoubleType()),
    T.StructField("ActionGeo_FullName", T.StringType()),
    T.StructField("ActionGeo_Lat", T.DoubleType()),
    T.StructField("ActionGeo_Long", T.DoubleType()),
])

MENTION_COLUMNS = MENTIONS_SCHEMA.fieldNames()
GKG_COLUMNS = GKG_SCHEMA.fieldNames()
EVENT_COLUMNS = EVENTS_SCHEMA.fieldNames()

# Raw feed tables as delivered: the file a line came from, and the line.
FEED_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line", T.StringType()),
])

# Serving table for theme and day: column rules before a relational load.
SERVING_THEME_MAX_CHARS = 45
SERVING_TONE_TYPE = "decimal(9,6)"
