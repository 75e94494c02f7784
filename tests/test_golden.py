"""A hand-computed pipeline over a handful of rows built by the test, with
NULL tones, a NULL source, an orphan mention and a tie."""

import datetime as dt

from feed_rows import feed_df
from newsgrid.operators import clean, themes, tone


def _mention(eid, url, day, source, t):
    f = [str(eid), "", day + "000000", "1", source or "", url] + [""] * 7 + ["" if t is None else str(t), ""]
    return "\t".join(f)


def _doc(url, raw_themes):
    f = [""] * 26
    f[1], f[3], f[4], f[7] = "20180101000000", "x", url, raw_themes or ""
    return "\t".join(f)


def _event(eid, num):
    f = [""] * 61
    f[0], f[31] = str(eid), str(num)
    return "\t".join(f)


def _tables(spark):
    # Mentions, documents and events made up for the test.
    m = clean.clean_mentions(feed_df(spark, [
        _mention(1, "u1", "20180101", "a", 2.0), _mention(2, "u1", "20180101", "a", 2.0),
        _mention(1, "u2", "20180101", "b", -4.0), _mention(1, "u2", "20180102", "b", None),
        _mention(3, "u9", "20180102", "a", 1.0), _mention(2, "u1", "20180102", None, 5.0)]))
    g = clean.clean_gkg(feed_df(spark, [_doc("u1", "TAX_ECON;WB_12_HEALTH;"), _doc("u2", "ECON;WB_7;"),
                                        _doc("u3", None)]))
    e = clean.clean_events(feed_df(spark, [_event(1, 10), _event(2, 10), _event(4, 99)]))
    return m, g, e


def test_rankings(spark):
    m, g, _ = _tables(spark)
    assert [tuple(r) for r in themes.top_themes(g).collect()] == [("ECON", 2), ("HEALTH", 1)]
    assert [tuple(r) for r in themes.top_sources(m).collect()] == [("a", 3), ("b", 2)]
    counts = {r[0]: r[1] for r in themes.source_counts(m).collect()}
    assert counts == {"a": 3, "b": 2, None: 1}


def test_theme_tone(spark):
    m, g, _ = _tables(spark)
    fact = tone.mention_theme_fact(m, g, themes.top_themes(g), themes.top_sources(m))
    d1, d2 = dt.date(2018, 1, 1), dt.date(2018, 1, 2)
    assert sorted(tuple(r) for r in tone.theme_daily_tone(fact).collect()) == sorted([
        ("ECON", d1, 3, 0.0), ("ECON", d2, 1, None), ("HEALTH", d1, 2, 2.0)])
    assert sorted(tuple(r) for r in tone.theme_source_daily_tone(fact).collect()) == sorted([
        ("ECON", d1, "a", 2, 2.0), ("ECON", d1, "b", 1, -4.0), ("ECON", d2, "b", 1, None),
        ("HEALTH", d1, "a", 2, 2.0)])


def test_events(spark):
    m, _, e = _tables(spark)
    assert sorted(tuple(r) for r in tone.event_avg_tone(m).collect()) == [(1, -1.0), (2, 3.5), (3, 1.0)]
    top = tone.top_events(e, m, k=1).collect()
    assert [r["GLOBALEVENTID"] for r in top] == [1]
    assert tone.top_events(e, m).count() == 2


def test_trend_grains_and_filters(spark):
    m, g, _ = _tables(spark)
    from newsgrid.operators import trends
    fact = tone.mention_theme_fact(m, g, themes.top_themes(g), themes.top_sources(m))
    by_month = trends.theme_tone_trend(fact, grain="month", themes=["ECON"]).collect()
    assert {(r["Themes"], str(r["period"]), r["MentionSourceName"], r["count"]) for r in by_month} == {
        ("ECON", "2018-01-01", "a", 2), ("ECON", "2018-01-01", "b", 2)}
    by_day = trends.theme_tone_trend(fact, grain="day", start=dt.date(2018, 1, 2)).collect()
    assert {(r["Themes"], r["count"]) for r in by_day} == {("ECON", 1)}
