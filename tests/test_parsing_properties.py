"""Parsing rules against plain-Python restatements over many generated strings."""

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newsgrid.functions import parsing as P

NUMBERISH = st.text(alphabet=" 0123456789+-.eE", max_size=12)
STAMPISH = st.one_of(
    st.text(alphabet="0123456789", min_size=13, max_size=15),
    st.builds(lambda d, h, m, s: d.strftime("%Y%m%d") + f"{h:02d}{m:02d}{s:02d}",
              st.dates(dt.date(1990, 1, 1), dt.date(2030, 12, 31)),
              st.integers(0, 25), st.integers(0, 61), st.integers(0, 61)),
)
THEMEISH = st.text(alphabet="TAXWB_;019 ab", max_size=30)


def whole(s):
    if s is None or not re.fullmatch(r" *[+-]?[0-9]+ *", s):
        return None
    v = int(s.strip(" "))
    return v if -2 ** 63 <= v < 2 ** 63 else None


def decimal(s):
    if s is None or not re.fullmatch(r" *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *", s):
        return None
    return float(s.strip(" "))


def stamp_day(s):
    if s is None or not re.fullmatch(r"[0-9]{14}", s):
        return None
    try:
        parts = (int(s[0:4]), int(s[4:6]), int(s[6:8]), int(s[8:10]), int(s[10:12]), int(s[12:14]))
        return dt.datetime(*parts).date()
    except ValueError:
        return None


def normalised(s):
    if s is None:
        return None
    s = s.replace("TAX_", "").replace("WB_", "")
    return re.sub("[0-9]+", " ", s).replace("_", " ")


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


@settings(max_examples=5, deadline=None)
@given(st.lists(NUMBERISH, min_size=50, max_size=200))
def test_numbers(spark, values):
    assert _apply(spark, P.parse_long, values) == [whole(v) for v in values]
    got = _apply(spark, P.parse_double, values)
    want = [decimal(v) for v in values]
    assert all(a == b or (a is not None and b is not None and abs(a - b) <= 1e-12 * max(1, abs(b)))
               for a, b in zip(got, want))


@settings(max_examples=5, deadline=None)
@given(st.lists(STAMPISH, min_size=50, max_size=200))
def test_stamps(spark, values):
    assert _apply(spark, P.stamp_date, values) == [stamp_day(v) for v in values]


@settings(max_examples=5, deadline=None)
@given(st.lists(THEMEISH, min_size=50, max_size=200))
def test_themes(spark, values):
    assert _apply(spark, P.normalize_themes, values) == [normalised(v) for v in values]
    got = _apply(spark, P.theme_pieces, values)
    assert got == [[p.strip(" ") for p in v.split(";") if p.strip(" ")] for v in values]
