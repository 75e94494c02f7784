"""Parsing rules on small rows built by the test, including malformed ones."""

import datetime as dt

from pyspark.sql import functions as F

from feed_rows import feed_df
from newsgrid.functions import parsing as P
from newsgrid.operators import clean, themes


def _one(spark, expr, values, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"s {dtype}")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_whole_numbers(spark):
    got = _one(spark, P.parse_long, [" 7 ", "3000000000", "", "12.5", "1e3", "x", None, "-4", "99999999999999999999"])
    assert got == [7, 3000000000, None, None, None, None, None, -4, None]
    assert _one(spark, P.parse_int, ["3000000000", " 12 ", "\t5"]) == [None, 12, None]


def test_decimals(spark):
    got = _one(spark, P.parse_double, ["-2.5", " 1e3 ", ".5", "5.", "n/a", "NaN", "Infinity", "", "+0.25E-1"])
    assert got == [-2.5, 1000.0, 0.5, 5.0, None, None, None, None, 0.025]


def test_stamps_and_dates(spark):
    got = _one(spark, P.stamp_date, ["20180101231500", "20180101", "20180101231500x", "20180230000000", "20181301000000"])
    assert got == [dt.date(2018, 1, 1), None, None, None, None]
    got = _one(spark, P.compact_date, ["20180101", "20180230", "2018011", "", "201801011"])
    assert got == [dt.date(2018, 1, 1), None, None, None, None]
    ts = _one(spark, P.parse_stamp, ["20180101231500", "20180101246000"])
    assert ts[1] is None and ts[0] is not None


def test_theme_normalisation(spark):
    raw = ["WB_WORLDLANGUAGE_JAPANESE", "TAX_JOB_MAYOR;", "WB_2024_ANTI_CORRUPTION", "ZONE_C07_SAFETY",
           "SYNTAX_ERROR", "WTAX_B_X", "tax_low", "WB_12;A;A;", ";", "TAX_JOB_MAYOR;WB_12;"]
    got = _one(spark, P.normalize_themes, raw)
    assert got == ["WORLDLANGUAGE JAPANESE", "JOB MAYOR;", "  ANTI CORRUPTION", "ZONE C  SAFETY",
                   "SYNERROR", "X", "tax low", " ;A;A;", ";", "JOB MAYOR; ;"]


def test_theme_pieces_strip_only_spaces(spark):
    docs = spark.createDataFrame([("d1", " A ; ;A; B ;a  b"), ("d2", None), ("d3", ";")],
                                 "DocumentIdentifier string, Themes string")
    got = sorted(tuple(r) for r in themes.document_themes(docs).collect())
    assert got == [("d1", "A"), ("d1", "A"), ("d1", "a  b"), ("d1", " B")]


def test_clean_mentions_ragged_and_empty(spark):
    # Feed lines made up for the test, including ragged and junk ones.
    good = "\t".join(["5", "20180101000000", "20180101010203", "1", "src.example", "http://u/1"]
                     + [""] * 7 + [" -1.5 ", ""])
    short = "7\t\t20180102000000\t1\tsrc.example"
    long = good + "\textra\tmore"
    junk = "<html>"
    df = clean.clean_mentions(feed_df(spark, [good, short, long, "", junk, good]))
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == 5
    assert rows[0] == (5, "http://u/1", dt.date(2018, 1, 1), "src.example", -1.5)
    assert rows[1] == (7, None, dt.date(2018, 1, 2), "src.example", None)
    assert rows[2] == rows[0]
    assert rows[3] == (None, None, None, None, None)


def test_clean_events_keeps_text_and_zeros(spark):
    # An event line made up for the test, with an impossible date and bad numbers.
    f = [""] * 61
    f[0], f[1], f[6], f[28], f[30], f[31], f[34] = "11", "20180230", "ACTOR", "04", "2.5", "12.5", "n/a"
    f[52], f[56], f[57] = "Paris, Ile-de-France, France", "48.8", ""
    row = clean.clean_events(feed_df(spark, ["\t".join(f)])).collect()[0]
    assert row["GLOBALEVENTID"] == 11 and row["SQLDATE"] is None
    assert row["EventRootCode"] == "04" and row["NumMentions"] is None and row["AvgTone"] is None
    assert row["ActionGeo_FullName"] == "Paris, Ile-de-France, France"
    assert row["ActionGeo_Lat"] == 48.8 and row["ActionGeo_Long"] is None


def test_quoted_field_does_not_swallow_tabs(spark):
    # A made-up mention line whose source field starts with a double quote.
    f = ["9", "20180101000000", "20180101000000", "1", '"quoted', "http://u/9"] + [""] * 7 + ["1.0", ""]
    row = clean.clean_mentions(feed_df(spark, ["\t".join(f)])).collect()[0]
    assert row["MentionSourceName"] == '"quoted' and row["MentionIdentifier"] == "http://u/9"


def test_cluster_settings_scale_with_input():
    from newsgrid.plans.settings import cluster_settings
    big = cluster_settings(100 * 2 ** 40, 4000)
    small = cluster_settings(10 * 2 ** 20, 8)
    assert int(big["spark.sql.shuffle.partitions"]) == 412000
    assert int(small["spark.sql.shuffle.partitions"]) == 8
