"""Reports over a few made-up rows, with figures worked out by hand."""

import datetime as dt

import pytest
from newsgrid.operators import events, organizations, trends

JAN = [None, *(dt.date(2018, 1, d) for d in range(1, 32))]


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: [(x is not None, str(x)) for x in r])


def test_rolling_week_counts_calendar_days(spark):
    fact = spark.createDataFrame([
        ("ECON", JAN[1], "a", 2.0), ("ECON", JAN[1], "a", 4.0), ("ECON", JAN[7], "b", None), ("ECON", JAN[8], "b", -3.0),
        ("ECON", None, "b", 50.0), ("WAR", JAN[7], "a", None)],
        "Themes string, MentionTimeDate date, MentionSourceName string, MentionDocTone double")
    # The 1st is the last day of the 7th's week, and lies outside that of the 8th.
    assert rows(trends.theme_tone_rolling_7d(fact)) == [
        ("ECON", JAN[1], 2, 3.0), ("ECON", JAN[7], 3, 3.0), ("ECON", JAN[8], 2, -3.0), ("WAR", JAN[7], 1, None)]


def test_anomalies_need_seven_days_and_three_deviations(spark):
    # Tones 1 to 7 have mean 4 and a sample variance of 28 / 6.
    sd = (28 / 6) ** 0.5
    base = [(JAN[d], float(d)) for d in range(1, 8)]
    data = {
        "high": [*base, (JAN[8], 4 + 3.1 * sd)], "low": [*base, (JAN[28], 4 - 3.1 * sd)], "near": [*base, (JAN[8], 4 + 2.9 * sd)],
        "short": [*base[1:], (JAN[8], 99.0)], "old": [*base, (JAN[30], 99.0)], "flat": [*((d, 1.0) for d, _ in base), (JAN[8], 99.0)],
        "gap": [*base[1:], (JAN[1], None), (JAN[8], 99.0)]}
    daily = spark.createDataFrame([(k, d, 1, t) for k, v in data.items() for d, t in v],
                                  "Themes string, MentionTimeDate date, count long, AvgTone double")
    found = {r["Themes"]: r for r in trends.tone_anomaly_days(daily).collect()}
    assert set(found) == {"high", "low"}
    assert found["high"]["MentionTimeDate"] == JAN[8] and found["low"]["MentionTimeDate"] == JAN[28]
    assert (found["high"]["baseline_mean"], found["high"]["baseline_sd"]) == pytest.approx((4, sd))
    assert (found["high"]["z"], found["low"]["z"]) == pytest.approx((3.1, -3.1))


def test_first_report_goes_to_the_earliest_source(spark):
    at = [dt.datetime(2018, 1, 1, h) for h in range(4)]
    timed = spark.createDataFrame([
        (1, "b", at[1]), (1, "a", at[1]), (1, "c", at[2]), (1, "a", at[3]), (2, "é", at[0]), (2, "z", at[0]), (2, None, at[0]),
        (3, None, at[0]), (4, "a", None), (None, "a", at[0])], "GLOBALEVENTID long, MentionSourceName string, mention_time timestamp")
    found = events.event_first_report(events.source_first_mentions(timed))
    assert rows(found) == [(1, at[1], "a", 3), (2, at[0], "z", 2)]


def test_orphans_keep_repeats_and_match_no_nulls(spark):
    mention = "GLOBALEVENTID long, MentionIdentifier string, MentionTimeDate date, MentionSourceName string, MentionDocTone double"
    mentions = spark.createDataFrame([(e, u, JAN[1], "s", 1.0) for e, u in [
        (1, "u1"), (1, "u9"), (1, "u9"), (9, "u1"), (9, "u9"), (None, "u1"), (1, None)]], mention)
    documents = spark.createDataFrame([("u1",), ("u1",), (None,)], "DocumentIdentifier string")
    known = spark.createDataFrame([(1,), (1,), (None,)], "GLOBALEVENTID long")
    found = [(r[0], r[1], r["no_document"], r["no_event"]) for r in events.orphan_mentions(mentions, documents, known).collect()]
    assert sorted(found, key=str) == sorted([
        (1, "u9", True, False), (1, "u9", True, False), (9, "u1", False, True), (9, "u9", True, True),
        (None, "u1", False, True), (1, None, True, False)], key=str)


def test_impact_compares_the_weeks_around_an_event(spark):
    latest = spark.createDataFrame([
        (1, JAN[10], "Paris, France"), (2, JAN[1], "Lyon, France"), (3, None, "France"), (4, JAN[10], "Rome, Italy"), (5, JAN[10], None)],
        "GLOBALEVENTID long, SQLDATE date, ActionGeo_FullName string")
    mentions = spark.createDataFrame([
        (2, JAN[2], 90.0), (2, JAN[3], 1.0), (3, JAN[9], 3.0), (3, JAN[9], None), (1, JAN[9], 70.0),
        (2, JAN[10], -1.0), (2, JAN[10], -1.0), (3, JAN[16], -4.0), (3, JAN[17], 90.0), (1, JAN[11], 70.0), (4, JAN[10], 8.0)],
        "GLOBALEVENTID long, MentionTimeDate date, MentionDocTone double")
    top = spark.createDataFrame([(1,), (1,), (3,), (4,), (5,)], "GLOBALEVENTID long")
    # France before the 10th: 1 and 3; from then on: -1, -1 and -4.  Italy has no other event.
    assert rows(events.event_tone_impact(top, latest, mentions)) == [
        (1, JAN[10], "France", 2, 2.0, 3, -2.0, -4.0), (4, JAN[10], "Italy", 0, None, 0, None, None)]


def test_weekly_brief_of_organisations(spark):
    def line(day, names, tone, themes):
        f = [""] * 27
        f[1], f[7], f[13], f[15] = f"201801{day:02d}000000", themes, names, tone
        return ("\t".join(f),)

    # The 1st, 8th and 22nd of January 2018 are Mondays.
    lines = spark.createDataFrame([
        line(1, "acme; acme ;bolt", "2.0,1,1", "ECON;ECON;WAR"), line(7, "acme", "4.0", "WAR"), line(8, "acme", "-1.0,9", "B;A"),
        line(9, "acme;", "", ""), line(22, "acme", "5.0", ""), line(40, "acme", "5.0", "ECON")], "line string")
    assert rows(organizations.organization_weekly_brief(lines)) == [
        ("acme", JAN[1], 2, 3.0, None, "WAR"), ("acme", JAN[8], 2, -1.0, -4.0, "A"), ("acme", JAN[22], 1, 5.0, None, None),
        ("bolt", JAN[1], 1, 2.0, None, "ECON")]
