"""Batch jobs with stored stages: the end-to-end run, resuming a stopped
ingestion, merging into current-state tables and loading serving tables.

Stages talk to each other only through stored Parquet tables under an output
folder the caller names.  A stored stage is a lineage cut: a lost executor
recomputes from the last stored table, never from the raw feeds, and a stage
that is read twice (tone sums per theme, source and day) is computed once.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from newsgrid.operators import clean, quality, serving, themes, tone
from newsgrid.plans import storage
from newsgrid.plans.tables import FeedTables, NewsTables
from newsgrid.schemas import EVENT_COLUMNS, EVENTS_SCHEMA, GKG_COLUMNS, GKG_SCHEMA, MENTION_COLUMNS, MENTIONS_SCHEMA
from newsgrid.sources.sinks import repartition_for_write, write_csv, write_jdbc, write_parquet


@dataclass
class JdbcTarget:
    """A relational database to load the serving results into."""
    url: str
    properties: dict[str, str]
    tables: dict[str, str] = field(default_factory=lambda: {
        "theme_daily_tone": "agg1", "theme_source_daily_tone": "agg2", "top_events": "event"})
    theme_column_source_table: str = "Themes"
    write_tasks: int = 8


def store_clean(df: DataFrame, path: str, partition_by: str | None, mode: str) -> None:
    """Write a clean table, partitioned by day when asked."""
    write_parquet(df, path, mode=mode, partition_by=[partition_by] if partition_by else None)


#: Name of the load that an end-to-end run stores; later periods are stored beside it.
FIRST_LOAD = "first"

#: The stored clean tables in the order of their loading: their name among ``NewsTables`` and their day column.
CLEAN_TABLES = {"clean_mentions": ("mentions", "MentionTimeDate"), "clean_gkg": ("documents", "DATE"),
                "clean_events": ("events", "SQLDATE")}


def _paths(out_dir: str) -> dict[str, str]:
    out = out_dir.rstrip("/")
    return {
        "clean_mentions": f"{out}/clean/mentions",
        "clean_gkg": f"{out}/clean/gkg",
        "clean_events": f"{out}/clean/events",
        "top_themes": f"{out}/rankings/top_themes",
        "top_sources": f"{out}/rankings/top_sources",
        "theme_daily_tone": f"{out}/results/theme_daily_tone",
        "theme_source_daily_tone": f"{out}/results/theme_source_daily_tone",
        "top_events": f"{out}/results/top_events",
    }


class StoredTables(NewsTables):
    """Clean tables and rankings as a run stored them: reports on these parse no feed and rank nothing anew."""

    def __init__(self, spark: SparkSession, out_dir: str):
        super().__init__(spark, out_dir)
        self.paths = _paths(out_dir)

    def clean(self, name: str, schema: StructType, columns: list[str]) -> DataFrame:
        """Rows of the finished loads only; ``load`` is a column too."""
        found = self.spark.read.schema(StructType([*schema.fields, StructField("load", StringType())])).parquet(self.paths[name])
        return found.where(F.col("load").isin(finished_loads(self.spark, self.root))).select(*columns)

    @cached_property
    def mentions(self) -> DataFrame:
        return self.clean("clean_mentions", MENTIONS_SCHEMA, MENTION_COLUMNS)

    @cached_property
    def documents(self) -> DataFrame:
        return self.clean("clean_gkg", GKG_SCHEMA, GKG_COLUMNS)

    @cached_property
    def events(self) -> DataFrame:
        return self.clean("clean_events", EVENTS_SCHEMA, EVENT_COLUMNS)

    @cached_property
    def top_themes(self) -> DataFrame:
        return self.spark.read.parquet(self.paths["top_themes"])

    @cached_property
    def top_sources(self) -> DataFrame:
        return self.spark.read.parquet(self.paths["top_sources"])


def finished_loads(spark: SparkSession, out_dir: str) -> list[str]:
    """Names of the loads whose clean tables are complete, one for each period stored."""
    return [r[0] for r in spark.read.schema("load string").parquet(f"{out_dir.rstrip('/')}/loads").distinct().collect()]


def store_feeds(tables: NewsTables, out_dir: str, load: str = FIRST_LOAD, partition_events: bool = False) -> None:
    """Clean the three feeds of ``tables`` into the stored clean tables.

    The first load replaces everything stored.  Any other is added in folders of
    its own, and its three tables become visible together once all are complete;
    until then a repeat starts them anew.
    """
    paths, mode = _paths(out_dir), "overwrite" if load == FIRST_LOAD else "append"
    for name, (table, day) in CLEAN_TABLES.items():
        df, by_day = getattr(tables, table), day if partition_events or name != "clean_events" else None
        if load == FIRST_LOAD:
            write_parquet(df.withColumn("load", F.lit(load)), paths[name], partition_by=["load", by_day] if by_day else ["load"])
        else:
            store_clean(df, f"{paths[name]}/load={load}", by_day, "overwrite")
    spark = tables.spark
    spark.createDataFrame([(load,)], "load string").coalesce(1).write.mode(mode).parquet(f"{out_dir.rstrip('/')}/loads")


def store_rankings(spark: SparkSession, out_dir: str) -> None:
    """Rank themes and sources over the stored clean tables; each ranking also as headerless CSV."""
    paths, stored = _paths(out_dir), StoredTables(spark, out_dir)
    for name, ranking in (("top_themes", themes.top_themes(stored.documents)),
                          ("top_sources", themes.top_sources(stored.mentions))):
        write_parquet(ranking, paths[name])
        write_csv(spark.read.parquet(paths[name]), f"{out_dir.rstrip('/')}/rankings_csv/{name}")


def store_results(spark: SparkSession, out_dir: str) -> None:
    """The three serving results over the stored clean tables and rankings, as they stand."""
    out, paths, stored = out_dir.rstrip("/"), _paths(out_dir), StoredTables(spark, out_dir)
    partials_path = f"{out}/stages/theme_source_day_partials"
    write_parquet(tone.theme_source_day_partials(stored.fact), partials_path)
    partials = spark.read.parquet(partials_path)
    write_parquet(tone.source_daily_from_partials(partials), paths["theme_source_daily_tone"])
    write_parquet(tone.daily_from_partials(partials), paths["theme_daily_tone"])
    write_parquet(tone.top_events(stored.events, stored.mentions), paths["top_events"])


def end_to_end_run(spark: SparkSession, mention_feed: DataFrame, gkg_feed: DataFrame,
                   event_feed: DataFrame, out_dir: str, jdbc: JdbcTarget | None = None,
                   partition_events: bool = False) -> DataFrame:
    """Raw feeds to clean tables, rankings and the three serving results.

    Untrusted raw lines are written with their reason to a quarantine table
    beside the clean tables.  Every stored table under ``out_dir`` is replaced, so running twice on the
    same input stores the same results.  Returns one row per stored result with
    its row count.
    """
    out, paths = out_dir.rstrip("/"), _paths(out_dir)
    feeds = {"mentions": mention_feed, "gkg": gkg_feed, "events": event_feed}
    write_parquet(quality.quarantine_lines(feeds), f"{out}/clean/quarantine", partition_by=["feed"])
    store_feeds(FeedTables(spark, feeds), out_dir, partition_events=partition_events)
    store_rankings(spark, out_dir)
    store_results(spark, out_dir)

    violations = serving.serving_violations(spark.read.parquet(paths["theme_daily_tone"]))
    write_parquet(violations, f"{out}/results/serving_violations")
    if jdbc is not None:
        load_serving_tables(spark, paths, jdbc)

    tables = StoredTables(spark, out_dir)
    stored = {"clean_mentions": tables.mentions, "clean_gkg": tables.documents, "clean_events": tables.events}
    counts = [(name, (stored[name] if name in stored else spark.read.parquet(path)).count()) for name, path in paths.items()]
    return spark.createDataFrame(counts, "name string, rows bigint")


def add_period(spark: SparkSession, delivered: NewsTables, out_dir: str, period: str, partition_events: bool = False) -> None:
    """Add a period's feeds to the stored clean tables, once.

    A load that stopped half-way left nothing that readers see and can be
    repeated; repeating a finished one changes nothing.
    """
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", period) or period == FIRST_LOAD:
        raise ValueError(f"not a name for a later period: {period!r}")
    if period not in finished_loads(spark, out_dir):
        store_feeds(delivered, out_dir, period, partition_events)


def stored_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows of each stored clean table per day, and how many of them later periods added."""
    tables = StoredTables(spark, out_dir)
    schemas = {"clean_mentions": MENTIONS_SCHEMA, "clean_gkg": GKG_SCHEMA, "clean_events": EVENTS_SCHEMA}
    counts = [tables.clean(name, schemas[name], [day, "load"]).groupBy(F.lit(name).alias("name"), F.col(day).alias("day"))
                    .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("load") != FIRST_LOAD).alias("added"))
              for name, (_, day) in CLEAN_TABLES.items()]
    return reduce(DataFrame.unionByName, counts)


def load_next_period(spark: SparkSession, delivered: NewsTables, out_dir: str, period: str,
                     partition_events: bool = False) -> DataFrame:
    """Add a new period's feeds to the stored clean tables and rebuild the tone reports.

    ``period`` names the load, such as ``2018-q2``.  A period is loaded once: a
    load that stopped half-way can be repeated, and repeating a finished one only
    rebuilds the reports.  ``partition_events`` is as in the first run.  The
    stored rankings stay as they are, so figures remain comparable between
    periods.  Returns the daily tone per theme and source over all periods stored.
    """
    add_period(spark, delivered, out_dir, period, partition_events)
    store_results(spark, out_dir)
    return spark.read.parquet(_paths(out_dir)["theme_source_daily_tone"])


def load_serving_tables(spark: SparkSession, paths: dict[str, str], jdbc: JdbcTarget) -> None:
    """Append the three stored results to their relational tables, rule check first."""
    daily = spark.read.parquet(paths["theme_daily_tone"])
    broken = serving.serving_violations(daily).where(F.col("violations") > 0).collect()
    if broken:
        raise ValueError(f"serving rules broken, nothing loaded: {[tuple(r) for r in broken]}")
    per_source = serving.serving_conform_source(spark.read.parquet(paths["theme_source_daily_tone"]),
                                                jdbc.theme_column_source_table)
    loads = {
        "theme_daily_tone": serving.serving_conform(daily),
        "theme_source_daily_tone": per_source,
        "top_events": spark.read.parquet(paths["top_events"]),
    }
    for name, df in loads.items():
        write_jdbc(repartition_for_write(df, jdbc.write_tasks), jdbc.url, jdbc.tables[name],
                   jdbc.properties, num_partitions=jdbc.write_tasks)


def resume_ingest(spark: SparkSession, feeds: dict[str, DataFrame], load_log: DataFrame,
                  out_dir: str) -> DataFrame:
    """Load every feed file no finished log entry covers, exactly once.

    ``feeds`` maps log feed names (``mentions``, ``gkg``, ``events``) to raw
    feed tables.  The run:

    1. stores the pending files (those not finished in the given log nor in the
       job's own log under ``out_dir``) as this run's work list;
    2. writes their clean rows to ``clean/<feed>/load=<run>``, replacing that
       folder, so a retry of a stopped run rewrites rather than duplicates;
    3. only then appends one finished log row per file to the job's own log.

    Readers trust a load folder only when the log names its run
    (``read_loaded``), so a stop between 2 and 3 leaves nothing visible.
    Returns the work list: feed, source_file and its non-empty line count.
    """
    out = out_dir.rstrip("/")
    own_log_path = f"{out}/load_log"
    logs = load_log.select("run_id", "source_file", "feed", "finished_at")
    if storage.exists(spark, own_log_path):
        logs = logs.unionByName(spark.read.parquet(own_log_path)
                                .select("run_id", "source_file", "feed", "finished_at"))
    run_id = int((logs.agg(F.max("run_id")).first()[0] or 0) + 1)

    work_path = f"{out}/runs/run={run_id}/pending"
    write_parquet(quality.pending_files(logs, feeds), work_path)
    pending = spark.read.parquet(work_path)

    cleaners = {"mentions": (clean.clean_mentions, "MentionTimeDate"),
                "gkg": (clean.clean_gkg, "DATE"),
                "events": (clean.clean_events, None)}
    for feed, df in feeds.items():
        files = pending.where(F.col("feed") == feed).select("source_file")
        rows = df.join(files, "source_file", "left_semi")
        cleaner, day = cleaners[feed]
        store_clean(cleaner(rows), f"{out}/clean/{feed}/load={run_id}", day, "overwrite")

    finished = pending.select(
        F.lit(run_id).cast("bigint").alias("run_id"), "source_file", "feed",
        F.current_timestamp().alias("started_at"), F.current_timestamp().alias("finished_at"),
        F.col("lines").alias("line_count"),
    )
    finished.write.mode("append").parquet(own_log_path)
    return pending


def read_loaded(spark: SparkSession, out_dir: str, feed: str) -> DataFrame:
    """A clean table written by ``resume_ingest``, limited to loads the log shows finished."""
    out = out_dir.rstrip("/")
    runs = (spark.read.parquet(f"{out}/load_log").where(F.col("feed") == feed)
                 .select(F.col("run_id").alias("load")).distinct())
    return spark.read.parquet(f"{out}/clean/{feed}").join(runs, "load", "left_semi").drop("load")


def upsert_latest_events(spark: SparkSession, event_feed: DataFrame, table_root: str) -> DataFrame:
    """Merge new event exports into the current-state events table.

    A newer export replaces the stored one and an older one is ignored.  The
    table keeps each event's raw line, which decides ties; it is published as a
    new version, so readers of the previous version are never disturbed.
    Returns the current events, typed.
    """
    lines = event_feed.select("line")
    current = storage.read_current(spark, table_root)
    if current is not None:
        lines = lines.unionByName(current)
    return clean.events_with_stamp(storage.publish(clean.latest_event_lines(lines), table_root))


def upsert_serving_theme_day(spark: SparkSession, new_daily: DataFrame, initial_stored: DataFrame,
                             table_root: str) -> DataFrame:
    """Merge this period's theme-day tone into the serving table and publish the result.

    The first run merges into ``initial_stored``; later runs merge into the
    latest published version, so a rerun with the same inputs publishes the
    same rows again.
    """
    current = storage.read_current(spark, table_root)
    if current is None:
        tz = spark.conf.get("spark.sql.session.timeZone")
        stored = serving.stored_serving_rows(initial_stored, tz)
    else:
        stored = current.select("Themes", "MentionTimeDate", "count", "AvgTone",
                                F.lit(None).cast("timestamp").alias("loaded_at"))
    merged = serving.serving_upsert(serving.serving_conform(new_daily), stored)
    return storage.publish(merged, table_root)
