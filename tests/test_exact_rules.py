"""Rules at their edges, with expected values written by hand."""

from newsgrid.operators.quality import daily_coverage
from newsgrid.operators.trends import tone_distribution
from newsgrid.functions import parsing
from newsgrid.streaming.jobs import read_feed_stream
from pyspark.sql import functions as F


def test_a_final_line_break_is_not_part_of_a_number_or_date(spark):
    # Made-up corrupted fields.
    rows = spark.createDataFrame([("12\n", "1.5\r", "20180101000000\n", "20180101\n")], "i string, d string, s string, t string")
    kept = rows.select(*(F.col(c).rlike(p).alias(c) for c, p in (("i", parsing.WHOLE_NUMBER), ("d", parsing.DECIMAL_NUMBER),
                                                                ("s", parsing.STAMP_14), ("t", parsing.DATE_8)))).first()
    assert not any(kept)


def test_very_large_tones_keep_their_bin(spark):
    fact = spark.createDataFrame([("A", 1e30), ("A", -1.5)], "Themes string, MentionDocTone double")
    assert {r["bin_start"] for r in tone_distribution(fact).collect()} == {1e30, -2.0}


def test_a_day_of_empty_lines_is_covered_with_zeros(spark):
    feed = spark.createDataFrame([("20180102000000.c00.mentions.csv", "")], "source_file string, line string")
    found = daily_coverage({"mentions": feed, "gkg": feed.limit(0), "events": feed.limit(0)}).collect()
    assert [(str(r["day"]), r["mention_lines"], r["gkg_lines"], r["event_lines"]) for r in found] == [("2018-01-02", 0, 0, 0)]


def test_streams_read_a_feed_stored_as_a_folder_of_parts(spark, scratch):
    feed = spark.createDataFrame([(f"f{i}", "x") for i in range(10)], "source_file string, line string")
    feed.repartition(3).write.parquet(f"{scratch}/mention_feed.parquet")
    (read_feed_stream(spark, f"{scratch}/mention_feed.parquet").writeStream.format("parquet").trigger(availableNow=True)
     .option("checkpointLocation", f"{scratch}/progress").start(f"{scratch}/out").awaitTermination())
    assert spark.read.parquet(f"{scratch}/out").count() == 10
