"""Continuous jobs over the mention feed with Structured Streaming.

Every job reads the feed with ``readStream`` and keeps its progress in a
checkpoint folder under the caller's output folder, so a restart resumes
where the last committed micro-batch ended, without losing or repeating
input.  Sinks are exactly-once: either Spark's file sink (its commit log
names the files of each batch) or ``foreachBatch`` writing a folder keyed by
the batch id, which a replayed batch overwrites.

Windowed figures must count every row, however late.  Spark's stateful
window aggregation drops rows behind the watermark, so these jobs instead
aggregate each micro-batch into small partial rows (count, tone sum, tone
count per key), compact them periodically, and re-aggregate when read.  A
late row simply adds another partial row to its window.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from newsgrid.functions.parsing import parse_stamp
from newsgrid.operators import clean, themes
from newsgrid.operators.tone import mention_document_pairs
from newsgrid.functions.parsing import theme_pieces
from newsgrid.plans import storage
from newsgrid.schemas import FEED_SCHEMA, MENTIONS_SCHEMA
from newsgrid.sources.feeds import delivered_files, with_source_file
from newsgrid.sources.sinks import write_parquet


def read_feed_stream(spark: SparkSession, feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet feed files arriving in a folder, as a stream of ``(source_file, line)`` rows.

    ``feed`` is a table stored as one Parquet file or as a folder of them, or a
    pattern such as ``<folder>/*.parquet``; new files are picked up as they land.
    """
    feed = feed.rstrip("/")
    reader = spark.readStream.schema(FEED_SCHEMA)
    if feed.endswith(".parquet") and not any(ch in feed.rpartition("/")[2] for ch in "*?["):
        # As a pattern for this one name, the path may be a file or a folder of part files.
        feed = f"{feed[:-1]}[{feed[-1]}]"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(feed)


def read_feed_text_stream(spark: SparkSession, folder: str, glob: str = "*",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Delivered feed text files arriving in ``folder`` as ``(source_file, line)`` rows.

    ``glob`` keeps only matching file names (for example ``*.mentions.csv``).
    """
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return with_source_file(reader.load(delivered_files(folder, glob)))


def _run(writer, checkpoint: str, available_now: bool = True, path: str | None = None) -> None:
    """Start a query with its checkpoint and wait until it has processed what is available.

    With ``available_now`` the query reads everything present and stops (a
    catch-up run, for example scheduled every 15 minutes).  Otherwise it keeps
    running in the background after the data present at start is processed.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start(path) if path else writer.start()
    if available_now:
        query.awaitTermination()
    else:
        query.processAllAvailable()


# Micro-batches between compactions of the stored partials (a day of 15-minute batches).
COMPACT_EVERY = 96


class _Partials:
    """Per-batch partial aggregates of one windowed stream, with periodic compaction.

    Batches form spans of ``compact_every``; batch ``N`` writes
    ``partials/span=S/batch=N`` (replacing it when a batch is replayed).  The
    first batch of a span merges all earlier rows into ``compacted/span=S`` and
    logs the span afterwards.  A read opens the latest compaction and that one
    span's folders by name, so it costs the same however long the stream has
    run.  Nothing is deleted: older folders are simply no longer read.
    """

    def __init__(self, spark: SparkSession, out: str, schema: str, merge: Callable[[DataFrame], DataFrame],
                 partition_by: list[str] | None = None, compact_every: int = COMPACT_EVERY):
        self.spark, self.out, self.schema, self.merge = spark, out, schema, merge
        self.partition_by, self.compact_every = partition_by, compact_every

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch's partial rows and return them as stored."""
        span = batch_id // self.compact_every
        if batch_id > 0 and batch_id % self.compact_every == 0:
            write_parquet(self.merge(self._upto(span - 1)), f"{self.out}/compacted/span={span}", partition_by=self.partition_by)
            self.spark.createDataFrame([(span,)], "span int").write.mode("overwrite").parquet(f"{self.out}/spans/span={span}")
        path = f"{self.out}/partials/span={span}/batch={batch_id}"
        write_parquet(rows, path, partition_by=self.partition_by)
        return self.spark.read.schema(self.schema).parquet(path)

    def sink(self, build: Callable[[DataFrame], DataFrame]):
        """``foreachBatch`` handler storing ``build(batch)`` as the batch's partial rows."""
        def handle(batch: DataFrame, batch_id: int) -> None:
            self.write(build(batch), batch_id)
        return handle

    def _upto(self, span: int) -> DataFrame:
        """All rows of the batches up to the end of ``span``."""
        rows = self.spark.createDataFrame([], self.schema)
        for path in (f"{self.out}/partials/span={span}", f"{self.out}/compacted/span={span}"):
            if storage.exists(self.spark, path):
                rows = rows.unionByName(self.spark.read.schema(self.schema).parquet(path).select(*rows.columns))
        return rows

    def read(self) -> DataFrame:
        """All partial rows so far; empty before the first batch."""
        log = f"{self.out}/spans"
        span = self.spark.read.parquet(log).agg(F.max("span")).first()[0] if storage.exists(self.spark, log) else 0
        return self._upto(span)


def _timed(stream: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return clean.mentions_with_time(stream, keep).where(F.col("mention_time").isNotNull())


def _tone_partial(df: DataFrame, keys: list) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("MentionDocTone").alias("tone_sum"),
        F.count("MentionDocTone").alias("tone_n"),
    )


def _merge_tone(keys: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Merge tone partial rows of equal key into one."""
    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(F.sum("n").alias("n"), F.sum("tone_sum").alias("tone_sum"),
                                     F.sum("tone_n").alias("tone_n"))
    return merge


# Clean ingestion ------------------------------------------------------------

def _by_day(mentions: DataFrame, files_per_day: int = 4) -> DataFrame:
    """Rows of one day in a few tasks, so that catching up over many days writes few files for each."""
    share = F.pmod(F.xxhash64("MentionIdentifier", "GLOBALEVENTID"), F.lit(files_per_day))
    return mentions.repartition("MentionTimeDate", share)


def stream_clean_mentions(spark: SparkSession, feed_path: str, out_dir: str,
                          available_now: bool = True) -> DataFrame:
    """Clean mention lines as files arrive and append them to the clean table, by day."""
    table = f"{out_dir}/clean_mentions"
    writer = _by_day(clean.clean_mentions(read_feed_stream(spark, feed_path))).writeStream.format("parquet").partitionBy("MentionTimeDate").outputMode("append")
    _run(writer, f"{out_dir}/checkpoints/clean_mentions", available_now, table)
    return spark.read.schema(MENTIONS_SCHEMA).parquet(table).select(*MENTIONS_SCHEMA.fieldNames())


def stream_clean_mention_files(spark: SparkSession, folder: str, out_dir: str, glob: str = "*.mentions.csv",
                               available_now: bool = True) -> DataFrame:
    """Continuous ingestion from delivered mention text files into the day-partitioned clean table."""
    table = f"{out_dir}/clean_mentions"
    writer = _by_day(clean.clean_mentions(read_feed_text_stream(spark, folder, glob))).writeStream.format("parquet").partitionBy("MentionTimeDate").outputMode("append")
    _run(writer, f"{out_dir}/checkpoints/clean_mention_files", available_now, table)
    return spark.read.schema(MENTIONS_SCHEMA).parquet(table).select(*MENTIONS_SCHEMA.fieldNames())


def stream_dedup_lines(spark: SparkSession, feed_path: str, out_dir: str,
                       available_now: bool = True) -> DataFrame:
    """Drop mention lines already seen earlier in the stream, then clean the rest.

    The seen-set lives in the streaming state store, keyed by a SHA-256 digest
    of the line, so state per line is 32 bytes however long the line is.
    """
    table = f"{out_dir}/clean_mentions_unique"
    lines = (read_feed_stream(spark, feed_path).where(F.col("line") != "")
             .withColumn("digest", F.sha2(F.col("line"), 256))
             .dropDuplicates(["digest"]))
    cleaned = clean.clean_mentions(lines)
    writer = cleaned.writeStream.format("parquet").outputMode("append")
    _run(writer, f"{out_dir}/checkpoints/dedup_lines", available_now, table)
    return spark.read.schema(MENTIONS_SCHEMA).parquet(table)


def stream_late_mentions(spark: SparkSession, feed_path: str, out_dir: str,
                         available_now: bool = True, max_delay_seconds: int = 3600) -> DataFrame:
    """Side table of mentions that arrive more than ``max_delay_seconds`` after their time."""
    table = f"{out_dir}/late_mentions"
    rows = _timed(read_feed_stream(spark, feed_path), keep=["source_file"])
    arrival = parse_stamp(F.substring("source_file", 1, 14))
    late = (rows.select("source_file", "GLOBALEVENTID", "mention_time",
                        (F.unix_seconds(arrival) - F.unix_seconds("mention_time")).alias("lateness_seconds"))
                .where(F.col("lateness_seconds") > max_delay_seconds))
    _run(late.writeStream.format("parquet").outputMode("append"),
         f"{out_dir}/checkpoints/late_mentions", available_now, table)
    return spark.read.parquet(table).select("source_file", "GLOBALEVENTID", "mention_time", "lateness_seconds")


# Windowed aggregates ---------------------------------------------------------

def stream_source_windows(spark: SparkSession, feed_path: str, out_dir: str,
                          available_now: bool = True, minutes: int = 15, lateness_minutes: int = 60,
                          compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Mentions and average tone per source in fixed windows of mention time.

    Each micro-batch adds its partial rows (stored by batch and window day).
    Windows that end at least ``lateness_minutes`` before the latest mention
    time seen are then emitted once to ``emitted/``; reading the partials only
    for the days those windows cover keeps the emission cost per batch
    independent of the stream's history.  Rows later than the allowed lateness
    still count in the final figures, which this function returns.
    """
    out = f"{out_dir}/source_windows"
    rows = _timed(read_feed_stream(spark, feed_path)).where(F.col("MentionSourceName").isNotNull())
    schema = "MentionSourceName string, window_start timestamp, n bigint, tone_sum double, tone_n bigint, day date"
    store = _Partials(spark, out, schema, _merge_tone(["MentionSourceName", "window_start", "day"]),
                      partition_by=["day"], compact_every=compact_every)

    marks = "seen timestamp, emitted timestamp"

    def final(partials: DataFrame) -> DataFrame:
        return (partials.groupBy("MentionSourceName", "window_start")
                .agg(F.sum("n").alias("mentions"), (F.sum("tone_sum") / F.sum("tone_n")).alias("AvgTone")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        w = F.window("mention_time", f"{minutes} minutes").start.alias("window_start")
        parts = _tone_partial(batch, ["MentionSourceName", w]).withColumn("day", F.to_date("window_start"))
        stored = store.write(parts, batch_id)
        # Each batch hands on two times: the latest window start seen, and up to when windows were emitted.
        before = f"{out}/marks/batch={batch_id - 1}"
        seen, emitted = spark.read.schema(marks).parquet(before).first() if storage.exists(spark, before) else (None, None)
        # The start of the latest window is at most the latest mention time, so the
        # cut-off derived from it never closes a window early.
        latest = stored.agg(F.max("window_start")).first()[0]
        seen = max((t for t in (seen, latest) if t is not None), default=None)
        cutoff = seen - timedelta(minutes=lateness_minutes) if seen is not None else None
        if cutoff is not None and (emitted is None or cutoff > emitted):
            end = F.col("window_start") + F.expr(f"INTERVAL {minutes} MINUTES")
            # Day bounds only prune folders; they are widened by a day on each side so a
            # difference between the session and the Python time zone cannot drop a window.
            closing = (F.col("day") <= F.lit((cutoff + timedelta(days=1)).date())) & (end <= F.lit(cutoff))
            if emitted is not None:
                closing = closing & (F.col("day") >= F.lit((emitted - timedelta(days=1)).date())) & (end > F.lit(emitted))
            write_parquet(final(store.read().where(closing)), f"{out}/emitted/batch={batch_id}")
            emitted = cutoff
        spark.createDataFrame([(seen, emitted)], marks).write.mode("overwrite").parquet(f"{out}/marks/batch={batch_id}")

    _run(rows.writeStream.foreachBatch(handle), f"{out_dir}/checkpoints/source_windows", available_now)
    return final(store.read())


def stream_source_sliding_hour(spark: SparkSession, feed_path: str, out_dir: str,
                               available_now: bool = True, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Rolling one-hour mention volume per source, in windows starting every 15 minutes."""
    out = f"{out_dir}/source_sliding_hour"
    rows = _timed(read_feed_stream(spark, feed_path)).where(F.col("MentionSourceName").isNotNull())

    def build(batch: DataFrame) -> DataFrame:
        w = F.window("mention_time", "1 hour", "15 minutes").start.alias("window_start")
        return batch.groupBy("MentionSourceName", w).agg(F.count(F.lit(1)).alias("n"))

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy("MentionSourceName", "window_start").agg(F.sum("n").alias("n"))

    store = _Partials(spark, out, "MentionSourceName string, window_start timestamp, n bigint", merge,
                      compact_every=compact_every)
    _run(rows.writeStream.foreachBatch(store.sink(build)),
         f"{out_dir}/checkpoints/source_sliding_hour", available_now)
    return merge(store.read()).withColumnRenamed("n", "mentions")


def stream_theme_tone_windows(spark: SparkSession, feed_path: str, documents: DataFrame,
                              top_themes: DataFrame, top_sources: DataFrame, out_dir: str,
                              available_now: bool = True, compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Hourly mentions and tone of leading themes in leading sources, from the mention
    stream joined against stored documents and rankings (stream-static joins)."""
    out = f"{out_dir}/theme_tone_windows"
    rows = themes.keep_top(_timed(read_feed_stream(spark, feed_path)), top_sources, "MentionSourceName")
    pairs = mention_document_pairs(rows, documents, ["mention_time", "MentionDocTone"])
    fact = pairs.select("mention_time", "MentionDocTone", F.explode(theme_pieces("Themes")).alias("Themes"))
    fact = themes.keep_top(fact, top_themes, "Themes")

    def build(batch: DataFrame) -> DataFrame:
        return _tone_partial(batch, ["Themes", F.window("mention_time", "1 hour").start.alias("window_start")])

    store = _Partials(spark, out, "Themes string, window_start timestamp, n bigint, tone_sum double, tone_n bigint",
                      _merge_tone(["Themes", "window_start"]), compact_every=compact_every)
    _run(fact.writeStream.foreachBatch(store.sink(build)),
         f"{out_dir}/checkpoints/theme_tone_windows", available_now)
    return (store.read()
            .groupBy("Themes", "window_start")
            .agg(F.sum("n").alias("count"), (F.sum("tone_sum") / F.sum("tone_n")).alias("AvgTone")))


def stream_event_bursts(spark: SparkSession, feed_path: str, out_dir: str,
                        available_now: bool = True, gap_hours: int = 2,
                        compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Sessions of mentions per event, split by quiet gaps of ``gap_hours`` or more.

    Two times inside one aligned ``gap_hours`` bucket are always less than the
    gap apart, so a session never breaks inside a bucket.  Each micro-batch is
    therefore reduced to (event, bucket, first time, last time, rows); the
    sessions are then cut between consecutive buckets of an event.  An event
    holds at most one row per bucket, however many mentions it has.
    """
    out = f"{out_dir}/event_bursts"
    gap = gap_hours * 3600
    rows = _timed(read_feed_stream(spark, feed_path)).where(F.col("GLOBALEVENTID").isNotNull())

    def build(batch: DataFrame) -> DataFrame:
        bucket = F.floor(F.unix_seconds("mention_time") / gap).alias("bucket")
        return batch.groupBy("GLOBALEVENTID", bucket).agg(
            F.min("mention_time").alias("first"), F.max("mention_time").alias("last"),
            F.count(F.lit(1)).alias("n"))

    def merge(df: DataFrame) -> DataFrame:
        return (df.groupBy("GLOBALEVENTID", "bucket")
                  .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n")))

    store = _Partials(spark, out, "GLOBALEVENTID bigint, bucket bigint, first timestamp, last timestamp, n bigint",
                      merge, compact_every=compact_every)
    _run(rows.writeStream.foreachBatch(store.sink(build)),
         f"{out_dir}/checkpoints/event_bursts", available_now)
    return sessions_from_buckets(merge(store.read()), gap)


def sessions_from_buckets(buckets: DataFrame, gap_seconds: int) -> DataFrame:
    """Cut per-event bucket summaries into sessions at gaps of ``gap_seconds`` or more."""
    w = Window.partitionBy("GLOBALEVENTID").orderBy("first")
    prev_last = F.lag("last").over(w)
    starts = buckets.withColumn(
        "new_session",
        F.when(prev_last.isNull() | (F.unix_seconds("first") - F.unix_seconds(prev_last) >= gap_seconds), 1)
         .otherwise(0))
    numbered = starts.withColumn("session", F.sum("new_session").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return (numbered.groupBy("GLOBALEVENTID", "session")
                    .agg(F.min("first").alias("session_start"), F.max("last").alias("last"),
                         F.sum("n").alias("mentions"))
                    .select("GLOBALEVENTID", "session_start",
                            (F.col("last") + F.expr(f"INTERVAL {gap_seconds} SECONDS")).alias("session_end"),
                            "mentions"))


# Live leaderboard -------------------------------------------------------------

def stream_top_sources(spark: SparkSession, feed_path: str, out_dir: str,
                       available_now: bool = True, k: int = themes.TOP_SOURCES_K) -> DataFrame:
    """Running mention counts per source; after each batch the top ``k`` are republished.

    The running counts are Spark's streaming aggregation state (one row per
    source); each batch sees the complete counts and publishes a new version
    of the leaderboard, so readers always see a whole leaderboard.
    """
    board = f"{out_dir}/top_sources"
    counts = (clean.clean_mentions(read_feed_stream(spark, feed_path))
              .where(F.col("MentionSourceName").isNotNull())
              .groupBy("MentionSourceName").agg(F.count(F.lit(1)).alias("count")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        storage.publish(themes.top_k(batch, "MentionSourceName", k), board)

    _run(counts.writeStream.outputMode("complete").foreachBatch(publish),
         f"{out_dir}/checkpoints/top_sources", available_now)
    return storage.read_current(spark, board)
