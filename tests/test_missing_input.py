"""Empty feeds, periods without files and lines that look blank."""

import pytest
from pyspark.errors import AnalysisException

from feed_rows import feed_df
from newsgrid.operators import clean, models
from newsgrid.plans import pipeline
from newsgrid.plans.tables import DeliveredTables
from newsgrid.schemas import MENTION_FIELDS, MENTIONS_SCHEMA
from newsgrid.sources.feeds import read_delimited, read_feed_files


def test_only_empty_lines_are_skipped(spark, scratch):
    # Made-up lines: two fields, spaces, tabs, nothing, an opening quote.
    with open(f"{scratch}/20180101000000.c00.mentions.csv", "w", newline="") as out:
        out.write('7\t\tx\n  \n\t\t\n\n"a\tb\n')
    found = read_delimited(spark, scratch, MENTION_FIELDS).select(*MENTION_FIELDS[:3]).collect()
    assert sorted(map(tuple, found), key=str) == sorted([("7", None, "x"), ("  ", None, None), (None, None, None), ('"a', "b", None)], key=str)


def test_a_period_without_files_is_empty(spark, scratch):
    with open(f"{scratch}/20180101000000.c00.mentions.csv", "w") as out:
        out.write("7\n")
    assert read_feed_files(spark, scratch, "201801*").count() == 1
    none = read_feed_files(spark, scratch, "201901*")
    assert none.columns == ["source_file", "line"] and none.count() == 0
    assert DeliveredTables(spark, scratch).documents.count() == 0
    with pytest.raises(AnalysisException):
        read_feed_files(spark, f"{scratch}/missing")


def test_a_clean_table_without_rows_is_stored(spark, scratch):
    empty = feed_df(spark, ["x"]).where("false")
    pipeline.store_clean(clean.clean_mentions(empty), f"{scratch}/mentions", "MentionTimeDate", "append")
    assert spark.read.schema(MENTIONS_SCHEMA).parquet(f"{scratch}/mentions").count() == 0


def test_models_without_anything_to_learn_from_predict_null(spark):
    mentions = spark.createDataFrame([(1, "u", None, "a", None, None)], "GLOBALEVENTID long, MentionIdentifier string, "
                                     "MentionTimeDate date, MentionSourceName string, MentionDocTone double, mention_time timestamp")
    documents = spark.createDataFrame([("u", "OLD")], "DocumentIdentifier string, Themes string")
    assert [r["predicted_tone"] for r in models.mention_tone_model(mentions, documents).collect()] == [None]
    events = spark.createDataFrame([], "GLOBALEVENTID long")
    assert models.event_popularity_model(mentions, events, events).count() == 0
