"""Jobs with stored stages: reruns, restarts and exactly-once loading."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from compare import data_dir, diff_rows
from feed_rows import feed_df
from newsgrid.operators import clean
from newsgrid.plans import pipeline, queries, storage
from newsgrid.plans.tables import DeliveredTables, FeedTables, NewsTables
from newsgrid.sources.feeds import read_feed_table
from newsgrid.streaming import jobs as streams

ROOT = "sf0.001"


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_end_to_end_twice_stores_same_results(spark, scratch):
    t = NewsTables(spark, data_dir(ROOT))
    first = dict(_rows(pipeline.end_to_end_run(spark, t.mention_feed, t.gkg_feed, t.event_feed, scratch)))
    stored = _rows(spark.read.parquet(f"{scratch}/results/theme_daily_tone"))
    second = dict(_rows(pipeline.end_to_end_run(spark, t.mention_feed, t.gkg_feed, t.event_feed, scratch)))
    assert first == second
    assert diff_rows(stored, _rows(spark.read.parquet(f"{scratch}/results/theme_daily_tone"))) is None
    assert diff_rows(stored, _rows(queries.theme_daily_tone(spark, data_dir(ROOT)))) is None
    per_source = _rows(spark.read.parquet(f"{scratch}/results/theme_source_daily_tone"))
    assert diff_rows(per_source, _rows(queries.theme_source_daily_tone(spark, data_dir(ROOT)))) is None
    csv = spark.read.csv(f"{scratch}/rankings_csv/top_themes", schema="Themes string, count long")
    assert diff_rows(_rows(csv), _rows(spark.read.parquet(f"{scratch}/rankings/top_themes"))) is None


def test_resume_ingest_loads_each_file_once(spark, scratch):
    t = NewsTables(spark, data_dir(ROOT))
    feeds = {"mentions": t.mention_feed, "gkg": t.gkg_feed, "events": t.event_feed}
    log = t.table("load_log")
    pending = _rows(pipeline.resume_ingest(spark, feeds, log, scratch))
    assert pending
    again = _rows(pipeline.resume_ingest(spark, feeds, log, scratch))
    assert again == []
    done = {r[0] for r in log.where("finished_at is not null and feed = 'mentions'")
            .select("source_file").collect()}
    want = clean.clean_mentions(t.mention_feed.where(~F.col("source_file").isin(list(done))))
    got = pipeline.read_loaded(spark, scratch, "mentions").select(*want.columns)
    assert diff_rows(_rows(got), _rows(want)) is None


def test_resume_after_stop_before_logging(spark, scratch):
    t = NewsTables(spark, data_dir(ROOT))
    feeds = {"mentions": t.mention_feed}
    log = t.table("load_log")
    pipeline.resume_ingest(spark, feeds, log, scratch)
    # Simulate a stop after the rows were written but before the log entry.
    shutil.rmtree(os.path.join(scratch, "load_log"))
    pipeline.resume_ingest(spark, feeds, log, scratch)
    got = pipeline.read_loaded(spark, scratch, "mentions")
    pending = spark.read.parquet(f"{scratch}/runs/run=*/pending").select("lines")
    assert got.count() == pending.agg(F.sum("lines")).first()[0]


def test_serving_upsert_rerun_is_unchanged(spark, scratch):
    t = NewsTables(spark, data_dir(ROOT))
    root = f"{scratch}/serving"
    first = _rows(pipeline.upsert_serving_theme_day(spark, t.theme_daily, t.table("serving_theme_day"), root))
    second = _rows(pipeline.upsert_serving_theme_day(spark, t.theme_daily, t.table("serving_theme_day"), root))
    assert diff_rows(first, second) is None
    assert storage.current_version(spark, root) == 2


def test_latest_events_merge_keeps_newest(spark, scratch):
    t = NewsTables(spark, data_dir(ROOT))
    feed = t.event_feed
    older = feed.where(F.substring("source_file", 1, 8) < "20180201")
    newer = feed.where(F.substring("source_file", 1, 8) >= "20180201")
    root = f"{scratch}/events"
    pipeline.upsert_latest_events(spark, newer, root)
    merged = pipeline.upsert_latest_events(spark, older, root)
    assert diff_rows(_rows(merged), _rows(queries.latest_events(spark, data_dir(ROOT)))) is None


def _two_files(spark, scratch):
    """The mention feed split into two files in a fresh folder, to feed a stream in two arrivals."""
    feed = read_feed_table(spark, os.path.join(data_dir(ROOT), "mention_feed.parquet"))
    folder = f"{scratch}/feed"
    early = feed.where(F.substring("source_file", 1, 8) < "20180215")
    late = feed.where(F.substring("source_file", 1, 8) >= "20180215")
    early.coalesce(1).write.parquet(f"{folder}/a")
    late.coalesce(1).write.parquet(f"{folder}/b")
    return feed, folder


def test_stream_restart_neither_loses_nor_repeats(spark, scratch):
    feed, folder = _two_files(spark, scratch)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for f in os.listdir(f"{folder}/a"):
        if f.endswith(".parquet"):
            shutil.copy(f"{folder}/a/{f}", f"{landing}/a-{f}")
    out = f"{scratch}/out"
    streams.stream_clean_mentions(spark, f"{landing}/*.parquet", out)
    streams.stream_clean_mentions(spark, f"{landing}/*.parquet", out)
    for f in os.listdir(f"{folder}/b"):
        if f.endswith(".parquet"):
            shutil.copy(f"{folder}/b/{f}", f"{landing}/b-{f}")
    got = streams.stream_clean_mentions(spark, f"{landing}/*.parquet", out)
    assert diff_rows(_rows(got), _rows(clean.clean_mentions(feed))) is None


def test_stream_windows_count_late_rows(spark, scratch):
    feed, folder = _two_files(spark, scratch)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    out = f"{scratch}/out"
    # The later half arrives first, so the earlier half lands far behind any watermark.
    for part in ("b", "a"):
        for f in os.listdir(f"{folder}/{part}"):
            if f.endswith(".parquet"):
                shutil.copy(f"{folder}/{part}/{f}", f"{landing}/{part}-{f}")
        got = streams.stream_source_windows(spark, f"{landing}/*.parquet", out)
    want = queries.stream_source_windows(spark, data_dir(ROOT))
    assert diff_rows(_rows(got), _rows(want)) is None
    assert got.agg(F.sum("mentions")).first()[0] == clean.mentions_with_time(feed).where(
        "mention_time is not null and MentionSourceName is not null").count()


def test_stream_windows_emit_closed_windows_once(spark, scratch):
    feed, folder = _two_files(spark, scratch)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    out = f"{scratch}/out"
    for part in ("a", "b"):
        for f in os.listdir(f"{folder}/{part}"):
            if f.endswith(".parquet"):
                shutil.copy(f"{folder}/{part}/{f}", f"{landing}/{part}-{f}")
        final = streams.stream_source_windows(spark, f"{landing}/*.parquet", out)
    emitted = spark.read.parquet(f"{out}/source_windows/emitted").drop("batch")
    latest = clean.mentions_with_time(feed).agg(F.max("mention_time")).first()[0]
    rows = emitted.collect()
    assert rows
    keys = [(r["MentionSourceName"], r["window_start"]) for r in rows]
    assert len(keys) == len(set(keys))
    assert all(r["window_start"].timestamp() + 15 * 60 <= latest.timestamp() - 3600 for r in rows)
    want = {(r[0], r[1]): (r[2], r[3]) for r in final.collect()}
    for r in rows:
        m, t = want[(r["MentionSourceName"], r["window_start"])]
        assert r["mentions"] == m and (r["AvgTone"] == t or abs(r["AvgTone"] - t) < 1e-9)


def test_continuous_stream_picks_up_new_files(spark, scratch):
    feed, folder = _two_files(spark, scratch)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    for f in os.listdir(f"{folder}/a"):
        if f.endswith(".parquet"):
            shutil.copy(f"{folder}/a/{f}", f"{landing}/a-{f}")
    out = f"{scratch}/out"
    try:
        streams.stream_top_sources(spark, f"{landing}/*.parquet", out, available_now=False)
        (query,) = spark.streams.active
        for f in os.listdir(f"{folder}/b"):
            if f.endswith(".parquet"):
                shutil.copy(f"{folder}/b/{f}", f"{landing}/b-{f}")
        query.processAllAvailable()
        got = storage.read_current(spark, f"{out}/top_sources")
        assert diff_rows(_rows(got), _rows(queries.top_sources(spark, data_dir(ROOT)))) is None
    finally:
        for q in spark.streams.active:
            q.stop()


def test_compacted_partials_give_the_same_figures(spark, scratch):
    feed, folder = _two_files(spark, scratch)
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    out = f"{scratch}/out"
    for part in ("a", "b"):
        for f in os.listdir(f"{folder}/{part}"):
            if f.endswith(".parquet"):
                shutil.copy(f"{folder}/{part}/{f}", f"{landing}/{part}-{f}")
        windows = streams.stream_source_windows(spark, f"{landing}/*.parquet", out, compact_every=1)
        bursts = streams.stream_event_bursts(spark, f"{landing}/*.parquet", out, compact_every=1)
    assert os.path.isdir(f"{out}/source_windows/compacted/span=1")
    assert diff_rows(_rows(windows), _rows(queries.stream_source_windows(spark, data_dir(ROOT)))) is None
    assert diff_rows(_rows(bursts), _rows(queries.stream_event_bursts(spark, data_dir(ROOT)))) is None


def test_command_line_runs_a_job(spark, scratch):
    from newsgrid.__main__ import jobs, run
    assert "theme_daily_tone" in jobs() and len(jobs()) >= 90
    rows = run(spark, "top_sources", data_dir(ROOT), f"{scratch}/top_sources")
    assert rows == queries.top_sources(spark, data_dir(ROOT)).count()


def test_jobs_continue_from_their_state_folder(spark, scratch):
    root = data_dir(ROOT)
    assert queries.resume_ingest(spark, root, state=scratch).count() > 0
    assert queries.resume_ingest(spark, root, state=scratch).count() == 0


def test_reports_from_stored_tables_equal_those_from_feeds(spark, scratch):
    root = data_dir(ROOT)
    queries.end_to_end_run(spark, root, state=scratch)
    stored = pipeline.StoredTables(spark, scratch)
    for name in ("theme_tone_trend", "top_events", "tone_rollup"):
        job = getattr(queries, name)
        assert diff_rows(_rows(job(spark, stored)), _rows(job(spark, root))) is None


def test_jobs_read_delivered_text_files(spark, scratch):
    # Lines made up for the test; a carriage return is ordinary text.
    with open(f"{scratch}/20180101000000.c00.mentions.csv", "w", newline="") as out:
        out.write("7\t\t20180101000000\t1\ta\rb\tu1\n\n8\t\t20180101000000\t1\tc\tu2\n")
    got = queries.clean_mentions(spark, DeliveredTables(spark, scratch))
    assert sorted((r[0], r[3]) for r in got.collect()) == [(7, "a\rb"), (8, "c")]


def test_next_period_keeps_the_stored_rankings(spark, scratch):
    # Mentions and documents made up for the test; source "late" and theme "NEW" lead only in the second period.
    def tables(source, theme, n):
        mention = "\t".join(["1", "", "20180101000000", "1", source, f"u-{theme}"] + [""] * 7 + ["2.0", ""])
        document = "\t".join(["", "20180101000000", "", "x", f"u-{theme}", "", "", f"OLD;{theme};"])
        return FeedTables(spark, {"mentions": feed_df(spark, [mention] * n), "gkg": feed_df(spark, [document]),
                                  "events": feed_df(spark, ["1"])})
    pipeline.store_feeds(tables("early", "FIRST", 1), scratch)
    pipeline.store_rankings(spark, scratch)
    assert pipeline.load_next_period(spark, tables("late", "NEW", 9), scratch, "second").count() == 2
    got = pipeline.load_next_period(spark, tables("early", "NEW", 3), scratch, "third")
    # Two stored copies of the document that the three new mentions name.
    assert {r["Themes"]: r["count"] for r in got.collect()} == {"OLD": 7, "FIRST": 1}


def test_a_stopped_period_load_can_be_repeated(spark, scratch):
    # Lines made up for the test.
    mention = "\t".join(["1", "", "20180101000000", "1", "a", "u"] + [""] * 7 + ["2.0", ""])
    document = "\t".join(["", "20180101000000", "", "x", "u", "", "", "OLD;"])
    feeds = {"mentions": feed_df(spark, [mention]), "gkg": feed_df(spark, [document]), "events": feed_df(spark, ["1"])}
    pipeline.store_feeds(FeedTables(spark, feeds), scratch)
    pipeline.store_rankings(spark, scratch)

    class Stopped(FeedTables):
        @property
        def documents(self):
            raise RuntimeError("stopped")

    with pytest.raises(RuntimeError, match="stopped"):
        pipeline.load_next_period(spark, Stopped(spark, feeds), scratch, "next")
    # The first table is written, but what the stopped load left is not visible, and neither a repeat nor a second one doubles rows.
    assert spark.read.parquet(f"{scratch}/clean/mentions").count() == 2
    assert pipeline.StoredTables(spark, scratch).mentions.count() == 1
    for _ in range(2):
        report = pipeline.load_next_period(spark, FeedTables(spark, feeds), scratch, "next")
        assert pipeline.StoredTables(spark, scratch).mentions.count() == 2
        assert [r["count"] for r in report.collect()] == [4]
        assert {(r["name"], str(r["day"]), r["rows"], r["added"]) for r in pipeline.stored_days(spark, scratch).collect()} == {
            ("clean_mentions", "2018-01-01", 2, 1), ("clean_gkg", "2018-01-01", 2, 1), ("clean_events", "None", 2, 1)}
    for name in ("first", "a/b", ""):
        with pytest.raises(ValueError):
            pipeline.load_next_period(spark, FeedTables(spark, feeds), scratch, name)
