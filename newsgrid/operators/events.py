"""Event and source analytics over clean mentions and current events.

Aggregates group on the event or source id; Spark's partial aggregation
combines each key map-side, so an event holding a large share of all
mentions arrives at the reducer as one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsgrid.functions.parsing import field, parse_stamp, split_fields, stamp_date, theme_pieces
from newsgrid.operators.tone import event_avg_tone, join_event_tone


def source_daily_volume(mentions: DataFrame) -> DataFrame:
    """Mentions, distinct events and average tone per source and day."""
    return (mentions.where(F.col("MentionSourceName").isNotNull() & F.col("MentionTimeDate").isNotNull())
                    .groupBy("MentionSourceName", "MentionTimeDate")
                    .agg(F.count(F.lit(1)).alias("mentions"),
                         F.count_distinct("GLOBALEVENTID").alias("events"),
                         F.avg("MentionDocTone").alias("AvgTone")))


def source_first_mentions(timed_mentions: DataFrame) -> DataFrame:
    """When each source first mentioned each event: ``(GLOBALEVENTID, MentionSourceName, first_time)``."""
    rows = timed_mentions.where(F.col("GLOBALEVENTID").isNotNull() & F.col("mention_time").isNotNull()
                                & F.col("MentionSourceName").isNotNull())
    return rows.groupBy("GLOBALEVENTID", "MentionSourceName").agg(F.min("mention_time").alias("first_time"))


def event_first_report(first_mentions: DataFrame) -> DataFrame:
    """First source to report each event, when, and how many distinct sources covered it.

    Takes the rows of ``source_first_mentions``; sources tied on time go by name.
    """
    return (first_mentions.groupBy("GLOBALEVENTID")
                          .agg(F.min(F.struct("first_time", "MentionSourceName")).alias("first"),
                               F.count(F.lit(1)).alias("sources"))
                          .select("GLOBALEVENTID", "first.first_time",
                                  F.col("first.MentionSourceName").alias("first_source"), "sources"))


def mention_lag_daily(mention_feed: DataFrame) -> DataFrame:
    """Hours from event time to mention time, summarised per mention day."""
    f = F.col("f")
    rows = mention_feed.where(F.col("line") != "").select(split_fields("line").alias("f")).select(
        parse_stamp(field(f, 1)).alias("event_time"),
        parse_stamp(field(f, 2)).alias("mention_time"),
        stamp_date(field(f, 2)).alias("MentionTimeDate"),
    ).where(F.col("event_time").isNotNull() & F.col("mention_time").isNotNull())
    lag = (F.unix_seconds("mention_time") - F.unix_seconds("event_time")) / F.lit(3600.0)
    return (rows.select("MentionTimeDate", lag.alias("lag"))
                .groupBy("MentionTimeDate")
                .agg(F.count(F.lit(1)).alias("mentions"),
                     F.avg("lag").alias("avg_lag_hours"),
                     F.max("lag").alias("max_lag_hours")))


def actor_pair_tone(events: DataFrame) -> DataFrame:
    """Events, mean Goldstein score and mean tone per ordered pair of named actors."""
    return (events.where(F.col("Actor1Name").isNotNull() & F.col("Actor2Name").isNotNull())
                  .groupBy("Actor1Name", "Actor2Name")
                  .agg(F.count(F.lit(1)).alias("events"),
                       F.avg("GoldsteinScale").alias("avg_goldstein"),
                       F.avg("AvgTone").alias("avg_tone")))


def event_root_daily(events: DataFrame) -> DataFrame:
    """Events, mean Goldstein score and total feed mentions per root code and event day."""
    return (events.where(F.col("SQLDATE").isNotNull() & F.col("EventRootCode").isNotNull())
                  .groupBy("SQLDATE", "EventRootCode")
                  .agg(F.count(F.lit(1)).alias("events"),
                       F.avg("GoldsteinScale").alias("avg_goldstein"),
                       F.sum("NumMentions").cast("bigint").alias("mentions")))


def goldstein_tone_correlation(events: DataFrame) -> DataFrame:
    """Pearson correlation of Goldstein score and tone per root code.

    NULL for fewer than two events or a constant column, tested exactly with
    min = max rather than a floating-point variance.
    """
    rows = events.where(F.col("EventRootCode").isNotNull() & F.col("GoldsteinScale").isNotNull()
                        & F.col("AvgTone").isNotNull())
    agg = rows.groupBy("EventRootCode").agg(
        F.count(F.lit(1)).alias("events"),
        F.corr("GoldsteinScale", "AvgTone").alias("r"),
        (F.min("GoldsteinScale") < F.max("GoldsteinScale")).alias("gx"),
        (F.min("AvgTone") < F.max("AvgTone")).alias("gy"),
    )
    ok = (F.col("events") >= 2) & F.col("gx") & F.col("gy")
    return agg.select("EventRootCode", "events", F.when(ok, F.col("r")).alias("correlation"))


def country() -> Column:
    """Country of an event: the last part of its action place name."""
    return F.substring_index(F.col("ActionGeo_FullName"), ", ", -1)


def place_tone(events: DataFrame) -> DataFrame:
    """Events and average event tone per country, the last part of the action place name."""
    return (events.where(F.col("ActionGeo_FullName").isNotNull())
                  .groupBy(country().alias("country"))
                  .agg(F.count(F.lit(1)).alias("events"), F.avg("AvgTone").alias("avg_tone")))


def event_source_reach(mentions: DataFrame) -> DataFrame:
    """Mentions, distinct sources and documents, first and last day per event."""
    return (mentions.where(F.col("GLOBALEVENTID").isNotNull())
                    .groupBy("GLOBALEVENTID")
                    .agg(F.count(F.lit(1)).alias("mentions"),
                         F.count_distinct("MentionSourceName").alias("sources"),
                         F.count_distinct("MentionIdentifier").alias("documents"),
                         F.min("MentionTimeDate").alias("first_day"),
                         F.max("MentionTimeDate").alias("last_day")))


def event_tone_consistency(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Event-feed tone against the mean tone of the event's mentions."""
    joined = events.select("GLOBALEVENTID", "AvgTone").join(event_avg_tone(mentions), "GLOBALEVENTID")
    return (joined.where(F.col("AvgTone").isNotNull() & F.col("EventAvgTone").isNotNull())
                  .withColumn("diff", F.col("EventAvgTone") - F.col("AvgTone")))


def event_mention_counts(events: DataFrame, mentions: DataFrame) -> DataFrame:
    """Reported mention count against mentions actually delivered, per event."""
    delivered = (mentions.where(F.col("GLOBALEVENTID").isNotNull())
                         .groupBy("GLOBALEVENTID").agg(F.count(F.lit(1)).alias("delivered")))
    joined = events.select("GLOBALEVENTID", "NumMentions").join(delivered, "GLOBALEVENTID", "left")
    d = F.coalesce(F.col("delivered"), F.lit(0).cast("bigint"))
    return joined.select("GLOBALEVENTID", "NumMentions", d.alias("delivered"),
                         (F.col("NumMentions").cast("bigint") - d).alias("gap"))


def approx_distinct_events_daily(mentions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct events per mention day (HyperLogLog++, fixed-size state per day)."""
    return (mentions.where(F.col("MentionTimeDate").isNotNull() & F.col("GLOBALEVENTID").isNotNull())
                    .groupBy("MentionTimeDate")
                    .agg(F.approx_count_distinct("GLOBALEVENTID", rsd).cast("double").alias("events_estimate")))


def event_map_cells(events: DataFrame, mentions: DataFrame, degrees: float = 10.0) -> DataFrame:
    """Events, feed mention totals and mean mention tone per map cell."""
    rows = join_event_tone(events, event_avg_tone(mentions)).where(
        F.col("ActionGeo_Lat").isNotNull() & F.col("ActionGeo_Long").isNotNull())

    def cell(c: str):
        return (F.floor(F.col(c) / F.lit(degrees)) * F.lit(degrees)).cast("double")

    return (rows.groupBy(cell("ActionGeo_Lat").alias("lat_start"), cell("ActionGeo_Long").alias("long_start"))
                .agg(F.count(F.lit(1)).alias("events"),
                     F.sum("NumMentions").cast("bigint").alias("mentions"),
                     F.avg("EventAvgTone").alias("AvgTone")))


def orphan_mentions(mentions: DataFrame, documents: DataFrame, events: DataFrame) -> DataFrame:
    """Mentions naming a document or an event that was never delivered.

    The known-id sides are reduced to distinct ids first, so each join keeps
    exactly one output row per mention row.
    """
    doc_ids = (documents.where(F.col("DocumentIdentifier").isNotNull())
                        .select(F.col("DocumentIdentifier").alias("MentionIdentifier")).distinct()
                        .withColumn("has_document", F.lit(True)))
    event_ids = (events.where(F.col("GLOBALEVENTID").isNotNull()).select("GLOBALEVENTID").distinct()
                       .withColumn("has_event", F.lit(True)))
    flagged = (mentions.join(doc_ids, "MentionIdentifier", "left")
                       .join(event_ids, "GLOBALEVENTID", "left")
                       .select("GLOBALEVENTID", "MentionIdentifier", "MentionTimeDate",
                               "MentionSourceName", "MentionDocTone",
                               F.col("has_document").isNull().alias("no_document"),
                               F.col("has_event").isNull().alias("no_event")))
    return flagged.where(F.col("no_document") | F.col("no_event"))


def approx_sources_per_theme(mentions: DataFrame, documents: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated distinct sources mentioning documents that carry each theme.

    Mergeable sketches keep the join narrow: the mention side is reduced to
    one HyperLogLog sketch of sources per document (a single aggregation), the
    document side carries its distinct themes as one array, and themes are
    exploded after the join.  Sketches are unioned per theme and estimated.  A
    theme whose matched mentions all lack a source is still reported, with 0.
    """
    per_doc = (mentions.where(F.col("MentionIdentifier").isNotNull())
                       .groupBy("MentionIdentifier")
                       .agg(F.hll_sketch_agg("MentionSourceName", lg_k).alias("sources")))
    d = (documents.where(F.col("DocumentIdentifier").isNotNull())
                  .select("DocumentIdentifier", F.array_distinct(theme_pieces("Themes")).alias("themes")))
    pairs = (per_doc.join(d, per_doc.MentionIdentifier == d.DocumentIdentifier)
                    .select("sources", F.explode("themes").alias("Themes")))
    merged = pairs.groupBy("Themes").agg(F.hll_union_agg("sources", True).alias("sources"))
    return merged.select("Themes", F.hll_sketch_estimate("sources").cast("double").alias("sources_estimate"))


def event_tone_impact(top: DataFrame, latest: DataFrame, mentions: DataFrame, days: int = 7) -> DataFrame:
    """Tone of a country's other news in the ``days`` before each top event and from its day on.

    ``top`` holds the top events (at most the ranking's size), ``latest`` one
    row per event.  Mentions are first summed per event and day, then per
    country and day, where only the top events keep sums of their own; so an
    event's own mentions are left out by comparing ids, and the last join grows
    with the ranking and not with the feeds.
    """
    places = latest.select("GLOBALEVENTID", "SQLDATE", country().alias("country")).where(F.col("country").isNotNull())
    ids = top.select("GLOBALEVENTID").distinct()
    # Read twice below; stored once so the ranking behind it runs once.
    ids = ids.checkpoint()
    per_event = (mentions.where(F.col("MentionDocTone").isNotNull() & F.col("MentionTimeDate").isNotNull())
                         .groupBy("GLOBALEVENTID", "MentionTimeDate")
                         .agg(F.count(F.lit(1)).alias("n"), F.sum("MentionDocTone").alias("tone")))
    named = F.broadcast(ids.select("GLOBALEVENTID", F.col("GLOBALEVENTID").alias("other")))
    news = (per_event.join(places.drop("SQLDATE"), "GLOBALEVENTID").join(named, "GLOBALEVENTID", "left")
                     .groupBy("country", "MentionTimeDate", "other")
                     .agg(F.sum("n").alias("n"), F.sum("tone").alias("tone")))
    events = places.where(F.col("SQLDATE").isNotNull()).join(F.broadcast(ids), "GLOBALEVENTID")
    offsets = F.explode(F.sequence(F.lit(-days), F.lit(days - 1))).alias("offset")
    spans = events.select("*", offsets).withColumn("MentionTimeDate", F.date_add("SQLDATE", F.col("offset")))
    found = (spans.join(news, ["country", "MentionTimeDate"], "left")
                  .withColumn("counts", F.col("other").isNull() | (F.col("other") != F.col("GLOBALEVENTID"))))

    def total(value: str, side: Column) -> Column:
        return F.sum(F.when(side & F.col("counts"), F.col(value)))

    before, after = F.col("offset") < 0, F.col("offset") >= 0
    sums = found.groupBy("GLOBALEVENTID", "SQLDATE", "country").agg(
        F.coalesce(total("n", before), F.lit(0)).alias("mentions_before"), total("tone", before).alias("sum_before"),
        F.coalesce(total("n", after), F.lit(0)).alias("mentions_after"), total("tone", after).alias("sum_after"))
    tones = sums.withColumn("tone_before", F.try_divide("sum_before", "mentions_before")) \
                .withColumn("tone_after", F.try_divide("sum_after", "mentions_after"))
    return tones.select("GLOBALEVENTID", "SQLDATE", "country", "mentions_before", "tone_before",
                        "mentions_after", "tone_after", (F.col("tone_after") - F.col("tone_before")).alias("change"))
