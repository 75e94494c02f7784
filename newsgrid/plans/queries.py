"""Named jobs over one data folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the feed tables as ``<name>.parquet``, or a
``NewsTables`` such as ``DeliveredTables`` (text files) or ``StoredTables``
(what an earlier run cleaned and ranked).  Every job reads whole tables; the
only limits are the top-k cuts that are the point of a ranking and the preview
that is the point of ``fact_preview``.

Jobs with a ``state`` argument continue from what an earlier call with the same
folder stored there; without it each call starts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgrid.functions import parsing
from newsgrid.operators import clean, events, graph, models, organizations, quality, serving, themes, tone, trends
from newsgrid.plans import pipeline, storage
from newsgrid.plans.tables import NewsTables
from newsgrid.schemas import MENTION_COLUMNS, MENTION_FIELDS, MENTIONS_SCHEMA
from newsgrid.sources import sinks
from newsgrid.streaming import jobs as streams


def _t(spark: SparkSession, root: str | NewsTables) -> NewsTables:
    return root if isinstance(root, NewsTables) else NewsTables(spark, root)


def _state(spark: SparkSession, job: str, state: str | None) -> str:
    """The folder a job continues from, or a fresh one."""
    return state or storage.new_run_dir(spark, job)


# Cleaning ------------------------------------------------------------------

def clean_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Raw mention lines typed into the five-column mentions table every later job reads."""
    return _t(spark, root).mentions


def clean_gkg(spark: SparkSession, root: str) -> DataFrame:
    """Raw document lines reduced to URL, day, source and normalised theme list."""
    return _t(spark, root).documents


def clean_events(spark: SparkSession, root: str) -> DataFrame:
    """Raw event lines typed into the eleven-column events table; re-exports stay separate."""
    return _t(spark, root).events


def latest_events(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The current state of each event, merged into the stored table: its most recent export."""
    out = _state(spark, "latest_events", state)
    return pipeline.upsert_latest_events(spark, _t(spark, root).event_feed, f"{out}/latest_events")


def distinct_documents(spark: SparkSession, root: str) -> DataFrame:
    """One current record per document URL when a document is crawled again."""
    return clean.distinct_documents(_t(spark, root).gkg_feed)


def dedup_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct mention record once, for consumers that need no repeats."""
    return clean.dedup_mentions(_t(spark, root).mentions)


# Themes and sources --------------------------------------------------------

def document_themes(spark: SparkSession, root: str) -> DataFrame:
    """One row per theme occurrence of each document: the unit of theme counts and tone."""
    return themes.document_themes(_t(spark, root).documents)


def theme_counts(spark: SparkSession, root: str) -> DataFrame:
    """How often each theme occurs across all documents, unweighted by mentions."""
    return themes.theme_counts(_t(spark, root).documents)


def top_themes(spark: SparkSession, root: str) -> DataFrame:
    """The 200 most frequent themes of the period."""
    return _t(spark, root).top_themes


def source_counts(spark: SparkSession, root: str) -> DataFrame:
    """Mentions per source, keeping the group of mentions without a source."""
    return themes.source_counts(_t(spark, root).mentions)


def top_sources(spark: SparkSession, root: str) -> DataFrame:
    """The 100 sources with most mentions."""
    return _t(spark, root).top_sources


def theme_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """First and last document day of each theme, and how many documents carry it."""
    return themes.theme_first_seen(_t(spark, root).documents)


def theme_monthly_top(spark: SparkSession, root: str) -> DataFrame:
    """The twenty most frequent themes of each month by document date."""
    return themes.theme_monthly_top(_t(spark, root).documents)


def theme_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """How often two leading themes appear in the same document."""
    t = _t(spark, root)
    return themes.theme_cooccurrence(t.documents, t.top_themes)


def approx_top_themes(spark: SparkSession, root: str) -> DataFrame:
    """Heavy-hitter themes holding at least 0.2% of all theme occurrences."""
    return themes.approx_top_themes(_t(spark, root).documents)


# Tone ----------------------------------------------------------------------

def mention_theme_fact(spark: SparkSession, root: str) -> DataFrame:
    """Mention-theme pairs for leading themes in leading sources: input of all theme tone figures."""
    return _t(spark, root).fact


def fact_preview(spark: SparkSession, root: str) -> DataFrame:
    """Any 1000 fact rows, for a first look before full aggregation."""
    return tone.fact_preview(_t(spark, root).fact)


def theme_daily_tone(spark: SparkSession, root: str) -> DataFrame:
    """Daily mentions and average tone of each leading theme in the leading sources."""
    return _t(spark, root).theme_daily


def theme_source_daily_tone(spark: SparkSession, root: str) -> DataFrame:
    """Daily mentions and average tone of each leading theme per leading source."""
    return tone.theme_source_daily_tone(_t(spark, root).fact)


def event_avg_tone(spark: SparkSession, root: str) -> DataFrame:
    """Average tone of each event over all of its mentions."""
    return tone.event_avg_tone(_t(spark, root).mentions)


def top_events(spark: SparkSession, root: str) -> DataFrame:
    """The 1000 events with the largest feed mention count, with their mention tone."""
    t = _t(spark, root)
    return tone.top_events(t.events, t.mentions)


# Trends over the fact table --------------------------------------------------

def theme_daily_rank(spark: SparkSession, root: str) -> DataFrame:
    """The ten leading themes of each day by mentions."""
    return trends.theme_daily_rank(_t(spark, root).theme_daily)


def theme_tone_rolling_7d(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day rolling mentions and tone of each leading theme."""
    return trends.theme_tone_rolling_7d(_t(spark, root).fact)


def theme_tone_day_change(spark: SparkSession, root: str) -> DataFrame:
    """Change in a theme's tone from its previous active day."""
    return trends.theme_tone_day_change(_t(spark, root).theme_daily)


def tone_anomaly_days(spark: SparkSession, root: str) -> DataFrame:
    """Theme-days whose tone departs sharply from the theme's recent baseline."""
    return trends.tone_anomaly_days(_t(spark, root).theme_daily)


def source_theme_share(spark: SparkSession, root: str) -> DataFrame:
    """Each leading source's mix of leading themes."""
    return trends.source_theme_share(_t(spark, root).fact)


def theme_weekday_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Mentions of each leading theme by weekday, one column per day."""
    return trends.theme_weekday_pivot(_t(spark, root).fact)


def tone_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Counts and tone at theme-and-source, theme and overall level."""
    return trends.tone_rollup(_t(spark, root).fact)


def source_tone_bias(spark: SparkSession, root: str) -> DataFrame:
    """How far each source's tone on a theme lies from all sources' tone on it."""
    return trends.source_tone_bias(_t(spark, root).fact)


def approx_tone_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 10th, 50th and 90th tone percentiles per leading theme."""
    return trends.approx_tone_quantiles(_t(spark, root).fact)


def theme_momentum(spark: SparkSession, root: str) -> DataFrame:
    """Leading themes rising fastest: last week's rate against the four weeks before."""
    return trends.theme_momentum(_t(spark, root).fact)


def theme_tone_trend(spark: SparkSession, root: str) -> DataFrame:
    """Weekly tone of each leading theme by source."""
    return trends.theme_tone_trend(_t(spark, root).fact)


def theme_tone_drivers(spark: SparkSession, root: str) -> DataFrame:
    """What each source contributed to the weekly change of a leading theme's tone, over the spring feeds."""
    return trends.theme_tone_drivers(_t(spark, root).spring.fact)


def theme_tone_as_known(spark: SparkSession, root: str) -> DataFrame:
    """Daily theme tone of the spring feeds as it was known when each day ended, beside the final figures.

    Themes and sources are those that led the quarter before, as known by then.
    """
    t = _t(spark, root)
    m = clean.mentions_with_time(t.spring.mention_feed, ["source_file"]).withColumn("mention_arrival", tone.arrival_seconds())
    d = clean.clean_gkg(t.spring.gkg_feed, ["source_file"]).withColumn("document_arrival", tone.arrival_seconds())
    return tone.theme_tone_as_known(tone.mention_theme_fact(m, d, t.top_themes, t.top_sources,
                                                            ("mention_arrival",), ("document_arrival",)))


def tone_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Histogram of mention tone per leading theme in bins of width one."""
    return trends.tone_distribution(_t(spark, root).fact)


# Events and sources ---------------------------------------------------------

def source_daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Mentions, distinct events and average tone per source and day."""
    return events.source_daily_volume(_t(spark, root).mentions)


def event_first_report(spark: SparkSession, root: str) -> DataFrame:
    """The first source to report each event, when, and how many followed."""
    return events.event_first_report(_t(spark, root).source_first_mentions)


def mention_lag_daily(spark: SparkSession, root: str) -> DataFrame:
    """Hours from event to mention, summarised per mention day."""
    return events.mention_lag_daily(_t(spark, root).mention_feed)


def actor_pair_tone(spark: SparkSession, root: str) -> DataFrame:
    """Events, Goldstein score and tone per ordered pair of named actors."""
    return events.actor_pair_tone(_t(spark, root).latest_events)


def event_root_daily(spark: SparkSession, root: str) -> DataFrame:
    """Events, Goldstein score and feed mentions per root code and event day."""
    return events.event_root_daily(_t(spark, root).latest_events)


def goldstein_tone_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of Goldstein score and tone per event root code."""
    return events.goldstein_tone_correlation(_t(spark, root).latest_events)


def place_tone(spark: SparkSession, root: str) -> DataFrame:
    """Events and average tone per country of the action place."""
    return events.place_tone(_t(spark, root).latest_events)


def event_source_reach(spark: SparkSession, root: str) -> DataFrame:
    """Mentions, distinct sources and documents, first and last day per event."""
    return events.event_source_reach(_t(spark, root).mentions)


def event_tone_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Event-feed tone against the average tone of the event's mentions."""
    t = _t(spark, root)
    return events.event_tone_consistency(t.latest_events, t.mentions)


def event_mention_counts(spark: SparkSession, root: str) -> DataFrame:
    """Reported mention count against mentions delivered, per event."""
    t = _t(spark, root)
    return events.event_mention_counts(t.latest_events, t.mentions)


def approx_distinct_events_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct events mentioned per day."""
    return events.approx_distinct_events_daily(_t(spark, root).mentions)


def approx_sources_per_theme(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct sources mentioning documents with each theme."""
    t = _t(spark, root)
    return events.approx_sources_per_theme(t.mentions, t.documents)


def event_map_cells(spark: SparkSession, root: str) -> DataFrame:
    """Events, feed mention totals and mean mention tone per 10-degree map cell."""
    t = _t(spark, root)
    return events.event_map_cells(t.events, t.mentions)


def event_tone_impact(spark: SparkSession, root: str) -> DataFrame:
    """Tone of a country's other news in the week before each top event and in the week from its day on."""
    t = _t(spark, root)
    return events.event_tone_impact(tone.top_events(t.events, t.mentions), t.latest_events, t.mentions)


def organization_weekly_brief(spark: SparkSession, root: str) -> DataFrame:
    """Documents, tone, its weekly change and the leading theme of each organisation, by week."""
    return organizations.organization_weekly_brief(clean.latest_document_lines(_t(spark, root).gkg_feed))


def orphan_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Mentions naming a document or an event the feeds never delivered."""
    t = _t(spark, root)
    return events.orphan_mentions(t.mentions, t.documents, t.events)


# Data quality and operations -------------------------------------------------

def _feeds(t: NewsTables) -> dict[str, DataFrame]:
    return {"mentions": t.mention_feed, "gkg": t.gkg_feed, "events": t.event_feed}


def feed_quality(spark: SparkSession, root: str) -> DataFrame:
    """Missing and malformed values per kept column of each feed."""
    return quality.feed_quality_report(_feeds(_t(spark, root)))


def quarantine_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw lines that cannot be trusted, with the reason."""
    return quality.quarantine_lines(_feeds(_t(spark, root)))


def load_log_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Finished loads whose logged line count disagrees with the lines delivered."""
    t = _t(spark, root)
    return quality.load_log_reconcile(t.table("load_log"), _feeds(t))


def daily_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Lines delivered per feed per batch day."""
    return quality.daily_coverage(_feeds(_t(spark, root)))


# Serving ---------------------------------------------------------------------

def serving_conform(spark: SparkSession, root: str) -> DataFrame:
    """Theme-day tone shaped to the serving table's columns and types."""
    return serving.serving_conform(_t(spark, root).theme_daily)


def serving_violations(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the theme-day result that would break the serving rules."""
    return serving.serving_violations(_t(spark, root).theme_daily)


def serving_table_audit(spark: SparkSession, root: str) -> DataFrame:
    """The stored serving table checked against its rules."""
    return serving.serving_table_audit(_t(spark, root).table("serving_theme_day"))


# Jobs with stored stages (write under the session's shared checkpoint folder) ----

def serving_upsert_theme_day(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """This period's theme-day tone merged into the serving table, published as a new version."""
    t = _t(spark, root)
    out = _state(spark, "serving_upsert_theme_day", state)
    return pipeline.upsert_serving_theme_day(spark, t.theme_daily, t.table("serving_theme_day"),
                                             f"{out}/serving_theme_day")


def end_to_end_run(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Raw feeds to stored clean tables, rankings and serving results; row count per result."""
    t = _t(spark, root)
    out = _state(spark, "end_to_end_run", state)
    return pipeline.end_to_end_run(spark, t.mention_feed, t.gkg_feed, t.event_feed, out)


def resume_ingest(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Load each feed file the log does not show as finished, exactly once; returns the files loaded."""
    t = _t(spark, root)
    out = _state(spark, "resume_ingest", state)
    return pipeline.resume_ingest(spark, _feeds(t), t.table("load_log"), out)


# Streams (caught up over the whole feed with an available-now trigger) ----------

def stream_clean_mentions(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Continuous cleaning of arriving mention files into the day-partitioned clean table."""
    t = _t(spark, root)
    return streams.stream_clean_mentions(spark, t.path("mention_feed"), _state(spark, "stream", state))


def stream_dedup_lines(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Continuous cleaning that drops mention lines already seen in the stream."""
    t = _t(spark, root)
    return streams.stream_dedup_lines(spark, t.path("mention_feed"), _state(spark, "stream", state))


def stream_late_mentions(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Side table of mentions arriving more than an hour after their time."""
    t = _t(spark, root)
    return streams.stream_late_mentions(spark, t.path("mention_feed"), _state(spark, "stream", state))


def stream_source_windows(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Mentions and tone per source in 15-minute windows, from the stream."""
    t = _t(spark, root)
    return streams.stream_source_windows(spark, t.path("mention_feed"), _state(spark, "stream", state))


def stream_source_sliding_hour(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Rolling one-hour mention volume per source, every 15 minutes, from the stream."""
    t = _t(spark, root)
    return streams.stream_source_sliding_hour(spark, t.path("mention_feed"), _state(spark, "stream", state))


def stream_event_bursts(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Sessions of mentions per event split by two-hour gaps, from the stream."""
    t = _t(spark, root)
    return streams.stream_event_bursts(spark, t.path("mention_feed"), _state(spark, "stream", state))


def stream_top_sources(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """A live leaderboard of the 100 sources with most mentions."""
    t = _t(spark, root)
    return streams.stream_top_sources(spark, t.path("mention_feed"), _state(spark, "stream", state))


def stream_theme_tone_windows(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Hourly mentions and tone of leading themes, from the stream joined to stored documents."""
    t = _t(spark, root)
    out = _state(spark, "stream", state)
    stored = {"documents": t.documents, "top_themes": t.top_themes, "top_sources": t.top_sources}
    for name, df in stored.items():
        df.write.mode("overwrite").parquet(f"{out}/static/{name}")
    s = {name: spark.read.parquet(f"{out}/static/{name}") for name in stored}
    return streams.stream_theme_tone_windows(spark, t.path("mention_feed"), s["documents"],
                                             s["top_themes"], s["top_sources"], out)


# Graphs ----------------------------------------------------------------------

def story_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Events grouped into stories: linked through shared documents, transitively."""
    return graph.story_clusters(_t(spark, root).mentions)


def source_rank(spark: SparkSession, root: str) -> DataFrame:
    """Source influence by PageRank over who covered whose first reports."""
    t = _t(spark, root)
    path = f"{storage.new_run_dir(spark, 'source_rank')}/first_mentions"
    t.source_first_mentions.write.parquet(path)
    first = spark.read.parquet(path)
    return graph.source_rank(first, events.event_first_report(first))


def theme_communities(spark: SparkSession, root: str) -> DataFrame:
    """Communities of leading themes from their co-occurrence graph."""
    t = _t(spark, root)
    return graph.theme_communities(themes.theme_cooccurrence(t.documents, t.top_themes))


# Models ----------------------------------------------------------------------

def theme_tone_effects(spark: SparkSession, root: str) -> DataFrame:
    """Ridge coefficients of each leading theme on mention tone."""
    t = _t(spark, root)
    return models.theme_tone_effects(t.mentions, t.documents, t.top_themes, t.top_sources)


def theme_tone_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next-day tone of each leading theme from its daily history."""
    return models.theme_tone_forecast(_t(spark, root).theme_daily)


def mention_tone_model(spark: SparkSession, root: str) -> DataFrame:
    """Predicted tone for mentions whose tone is missing, from source and themes."""
    t = _t(spark, root)
    return models.mention_tone_model(t.mentions, clean.distinct_documents(t.gkg_feed))


def event_popularity_model(spark: SparkSession, root: str) -> DataFrame:
    """Chance that an event of the spring feeds reaches the top events, from its first six hours of mentions."""
    t = _t(spark, root).spring
    return models.event_popularity_model(t.timed_mentions, t.events, tone.top_events(t.events, t.mentions))


def world_tone_index(spark: SparkSession, root: str) -> DataFrame:
    """Daily tone of the world's news over both quarters, freed of which sources reported that day."""
    t = _t(spark, root)
    return models.world_tone_index(t.mentions.unionByName(t.spring.mentions))


# Building blocks as jobs over whole tables -------------------------------------

def split_named_columns(spark: SparkSession, root: str) -> DataFrame:
    """Every raw mention line split into its 15 named text fields."""
    return clean.named_fields(_t(spark, root).mention_feed, MENTION_FIELDS)


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """The five kept mention fields, still as text."""
    return split_named_columns(spark, root).select(*MENTION_COLUMNS)


def explode_themes(spark: SparkSession, root: str) -> DataFrame:
    """Every ';'-separated piece of every document's theme list, blanks and repeats kept."""
    return themes.explode_theme_list(_t(spark, root).documents)


def filter_nonblank(spark: SparkSession, root: str) -> DataFrame:
    """Theme pieces after stripping spaces, with blank pieces dropped."""
    return themes.document_themes(_t(spark, root).documents)


def join_mention_document(spark: SparkSession, root: str) -> DataFrame:
    """Every mention paired with every document row of the URL it names."""
    t = _t(spark, root)
    return tone.mention_document_pairs(t.mentions, t.documents,
                                       ["GLOBALEVENTID", "MentionTimeDate", "MentionSourceName", "MentionDocTone"])


def join_event_tone(spark: SparkSession, root: str) -> DataFrame:
    """Clean events with the average tone of their mentions; unmentioned events drop out."""
    t = _t(spark, root)
    return tone.join_event_tone(t.events, tone.event_avg_tone(t.mentions))


def semi_join_top_themes(spark: SparkSession, root: str) -> DataFrame:
    """Theme occurrences whose theme is one of the leading themes."""
    t = _t(spark, root)
    return themes.keep_top(themes.document_themes(t.documents), t.top_themes, "Themes")


def semi_join_top_sources(spark: SparkSession, root: str) -> DataFrame:
    """Mentions from one of the leading sources."""
    t = _t(spark, root)
    return themes.keep_top(t.mentions, t.top_sources, "MentionSourceName")


def limit_rows(spark: SparkSession, root: str) -> DataFrame:
    """Any 1000 rows of the mention-theme fact table."""
    return tone.fact_preview(_t(spark, root).fact)


def pipeline_end_to_end(spark: SparkSession, root: str) -> DataFrame:
    """The stored end-to-end run; one row per stored result with its row count."""
    return end_to_end_run(spark, root)


def string_split(spark: SparkSession, root: str) -> DataFrame:
    """Each raw mention line as its array of tab-separated pieces."""
    return _t(spark, root).mention_feed.select(parsing.split_fields("line").alias("fields"))


def array_get(spark: SparkSession, root: str) -> DataFrame:
    """Piece 5 (the document URL) of each raw mention line; NULL when absent or empty."""
    feed = _t(spark, root).mention_feed.where(F.col("line") != "")
    return feed.select(parsing.field(parsing.split_fields("line"), 5).alias("MentionIdentifier"))


def _gkg_field(spark: SparkSession, root: str, i: int) -> DataFrame:
    feed = _t(spark, root).gkg_feed.where(F.col("line") != "")
    return feed.select(parsing.field(parsing.split_fields("line"), i).alias("raw"))


def normalize_themes(spark: SparkSession, root: str) -> DataFrame:
    """Each document's raw theme list next to its normalised form."""
    return _gkg_field(spark, root, 7).select("raw", parsing.normalize_themes("raw").alias("Themes"))


def trim_theme(spark: SparkSession, root: str) -> DataFrame:
    """Each raw theme piece next to the piece with surrounding spaces stripped."""
    pieces = themes.explode_theme_list(_t(spark, root).documents).select(F.col("Themes").alias("raw"))
    return pieces.select("raw", F.trim("raw").alias("Themes"))


def _mention_field(spark: SparkSession, root: str, i: int) -> DataFrame:
    feed = _t(spark, root).mention_feed.where(F.col("line") != "")
    return feed.select(parsing.field(parsing.split_fields("line"), i).alias("raw"))


def parse_integer(spark: SparkSession, root: str) -> DataFrame:
    """Each raw event id next to its 64-bit integer value (NULL when malformed)."""
    return _mention_field(spark, root, 0).select("raw", parsing.parse_long("raw").alias("value"))


def parse_float(spark: SparkSession, root: str) -> DataFrame:
    """Each raw mention tone next to its floating-point value (NULL when malformed)."""
    return _mention_field(spark, root, 13).select("raw", parsing.parse_double("raw").alias("value"))


def parse_stamp_to_date(spark: SparkSession, root: str) -> DataFrame:
    """Each raw mention stamp next to the date it names (NULL unless a valid 14-digit time)."""
    return _mention_field(spark, root, 2).select("raw", parsing.stamp_date("raw").alias("value"))


def parse_compact_date(spark: SparkSession, root: str) -> DataFrame:
    """Each raw event day next to the date it names (NULL unless a valid 8-digit date)."""
    feed = _t(spark, root).event_feed.where(F.col("line") != "")
    raw = feed.select(parsing.field(parsing.split_fields("line"), 1).alias("raw"))
    return raw.select("raw", parsing.compact_date("raw").alias("value"))


# Sinks, read back from what they stored ------------------------------------------

def sink_parquet_append(spark: SparkSession, root: str) -> DataFrame:
    """Clean mentions appended, day-partitioned, to a fresh clean table, read back."""
    path = f"{storage.new_run_dir(spark, 'sink')}/clean_mentions"
    pipeline.store_clean(_t(spark, root).mentions, path, "MentionTimeDate", "append")
    return spark.read.schema(MENTIONS_SCHEMA).parquet(path).select(*MENTION_COLUMNS)


def sink_parquet_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """The theme ranking written twice in overwrite mode, read back: one copy remains."""
    path = f"{storage.new_run_dir(spark, 'sink')}/top_themes"
    ranking = _t(spark, root).top_themes
    sinks.write_parquet(ranking, path)
    sinks.write_parquet(ranking, path)
    return spark.read.parquet(path)


def sink_csv(spark: SparkSession, root: str) -> DataFrame:
    """The source ranking as headerless CSV in its own folder, read back with its schema."""
    path = f"{storage.new_run_dir(spark, 'sink')}/top_sources_csv"
    sinks.write_csv(_t(spark, root).top_sources, path)
    return spark.read.schema("MentionSourceName string, count bigint").csv(path)


def repartition_for_write(spark: SparkSession, root: str) -> DataFrame:
    """Daily theme tone spread over write tasks; the rows themselves do not change."""
    return sinks.repartition_for_write(_t(spark, root).theme_daily, 8)
