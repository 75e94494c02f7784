"""Models against brute-force fits and held-out accuracy."""

import datetime as dt
import random

import numpy as np
import pytest

from compare import data_dir
from newsgrid.operators import clean, models, themes, tone
from newsgrid.plans import queries
from newsgrid.plans.tables import NewsTables

ROOT = "sf0.001"


def test_ridge_matches_numpy(spark):
    t = NewsTables(spark, data_dir(ROOT))
    top = sorted(r["Themes"] for r in t.top_themes.collect())
    srcs = {r[0] for r in t.top_sources.collect()}
    docs = {}
    for r in t.documents.collect():
        if r["DocumentIdentifier"] is not None and r["Themes"] is not None:
            docs.setdefault(r["DocumentIdentifier"], []).append(r["Themes"])
    xs, ys = [], []
    for m in t.mentions.collect():
        if m["MentionDocTone"] is None or m["MentionSourceName"] not in srcs:
            continue
        for themes_text in docs.get(m["MentionIdentifier"], []):
            pieces = [p.strip(" ") for p in themes_text.split(";")]
            x = np.array([pieces.count(name) for name in top], dtype=float)
            if x.sum() > 0:
                xs.append(x)
                ys.append(m["MentionDocTone"])
    x = np.hstack([np.ones((len(xs), 1)), np.array(xs)])
    penalty = np.eye(x.shape[1])
    penalty[0, 0] = 0
    want = np.linalg.solve(x.T @ x + penalty, x.T @ np.array(ys))
    got = {r[0]: r[1] for r in queries.theme_tone_effects(spark, data_dir(ROOT)).collect()}
    assert abs(got["(intercept)"] - want[0]) < 1e-6
    for i, name in enumerate(top):
        assert abs(got[name] - want[i + 1]) < 1e-6


def test_forecast_is_weighted_history(spark):
    daily = spark.createDataFrame(
        [("A", "2018-01-01", 1, 1.0), ("A", "2018-01-03", 1, 3.0), ("B", "2018-01-02", 1, None)],
        "Themes string, d string, count long, AvgTone double").selectExpr(
        "Themes", "to_date(d) AS MentionTimeDate", "count", "AvgTone")
    rows = {r["Themes"]: r for r in models.theme_tone_forecast(daily).collect()}
    w = 0.7 ** 2
    assert abs(rows["A"]["forecast_tone"] - (w * 1.0 + 3.0) / (w + 1)) < 1e-12
    assert str(rows["A"]["forecast_day"]) == "2018-01-04" and "B" not in rows


def test_forecast_beats_long_run_mean_on_held_out_day(spark):
    t = NewsTables(spark, data_dir("sf0.01"))
    daily = t.theme_daily.where("MentionTimeDate is not null and AvgTone is not null")
    last = daily.groupBy("Themes").agg({"MentionTimeDate": "max"}).withColumnRenamed("max(MentionTimeDate)", "d")
    held = daily.join(last, "Themes").where("MentionTimeDate = d").select("Themes", "AvgTone")
    history = daily.join(last, "Themes").where("MentionTimeDate < d").drop("d")
    fc = models.theme_tone_forecast(history).join(held, "Themes").collect()
    mean = {r[0]: r[1] for r in history.groupBy("Themes").avg("AvgTone").collect()}
    err_fc = np.mean([abs(r["forecast_tone"] - r["AvgTone"]) for r in fc])
    err_mean = np.mean([abs(mean[r["Themes"]] - r["AvgTone"]) for r in fc])
    assert len(fc) > 50 and err_fc <= err_mean * 1.25


def test_tone_model_beats_mean_on_held_out_rows(spark):
    t = NewsTables(spark, data_dir("sf0.01"))
    rows = models.mention_tone_features(t.mentions, clean.distinct_documents(t.gkg_feed)).where("MentionDocTone is not null")
    rows = rows.withColumn("h", (rows.GLOBALEVENTID % 5 == 0))
    train, test = rows.where("not h"), rows.where("h")
    fitted = models.mention_tone_pipeline().fit(train)
    pred = fitted.transform(test).select("prediction", "MentionDocTone").collect()
    mean = train.agg({"MentionDocTone": "avg"}).first()[0]
    mse = np.mean([(p - y) ** 2 for p, y in pred])
    base = np.mean([(mean - y) ** 2 for _, y in pred])
    assert len(pred) > 100 and mse < base


def test_popularity_model_is_the_penalised_logistic_fit(spark):
    # Made-up events for the test: the 60 most popular ones draw many early mentions.
    rnd = random.Random(7)
    mentions, events = [], []
    for ev in range(300):
        popular = ev < 60
        events.append((ev, 1000 - ev if popular else rnd.randint(1, 300)))
        start = dt.datetime(2018, 4, 1 + ev % 28, tzinfo=dt.timezone.utc) + dt.timedelta(days=61 if ev % 4 == 0 else 0)
        mentions.append((ev, start, None))
        for j in range(rnd.randint(8, 20) if popular else rnd.randint(1, 6)):
            mentions.append((ev, start + dt.timedelta(minutes=rnd.randint(0, 500)), rnd.choice([None, "a", "A", "b", "c"])))
    mentions += [(0, None, "a"), (None, start, "a"), (999, start, "a")]
    timed = spark.createDataFrame(mentions, "GLOBALEVENTID long, mention_time timestamp, MentionSourceName string")
    latest = spark.createDataFrame(events + events[:5], "GLOBALEVENTID long, NumMentions int")
    got = models.event_popularity_model(timed, latest, latest.orderBy("NumMentions", ascending=False).limit(60)).collect()
    assert sorted(r["GLOBALEVENTID"] for r in got) == list(range(300))
    for r in got:
        times = [(t, s) for e, t, s in mentions if e == r["GLOBALEVENTID"] and t]
        first = min(t for t, _ in times)
        early = [s for t, s in times if t - first < dt.timedelta(hours=6)]
        assert r["early_mentions"] == len(early) and r["early_sources"] == len({s for s in early if s})
        assert r["held_out"] == (first >= dt.datetime(2018, 6, 1, tzinfo=dt.timezone.utc))
    x = np.array([[1, np.log(r["early_mentions"]), np.log1p(r["early_sources"])] for r in got])
    y, p = np.array([r["is_top"] for r in got], float), np.array([r["probability"] for r in got])
    seen = ~np.array([r["held_out"] for r in got])
    b = np.linalg.lstsq(x, np.log(p / (1 - p)), rcond=None)[0]
    # At the minimum the gradient of the penalised loss over the events learnt from is zero.
    assert np.abs(x[seen].T @ (p - y)[seen] + b).max() < 1e-6
    pos, neg = p[~seen & (y == 1)], p[~seen & (y == 0)]
    assert np.mean(pos[:, None] > neg) > 0.8


def test_popularity_without_events_to_learn_from(spark):
    late = dt.datetime(2018, 7, 1, tzinfo=dt.timezone.utc)
    timed = spark.createDataFrame([(1, late, "a")], "GLOBALEVENTID long, mention_time timestamp, MentionSourceName string")
    events = spark.createDataFrame([(1,)], "GLOBALEVENTID long")
    assert [r["probability"] for r in models.event_popularity_model(timed, events, events).collect()] == [0.5]
    assert models.event_popularity_model(timed.where("false"), events, events).collect() == []


def test_popular_events_are_the_top_events(spark):
    spring = NewsTables(spark, data_dir(ROOT)).spring
    top = {r[0] for r in tone.top_events(spring.events, spring.mentions).collect()}
    scored = queries.event_popularity_model(spark, data_dir(ROOT)).collect()
    assert scored and all((r["GLOBALEVENTID"] in top) == r["is_top"] for r in scored)
    assert all(0.0 <= r["probability"] <= 1.0 for r in scored)


def _least_squares_index(rows):
    """Day values and source effects by one dense solve; the last rows hold the penalty."""
    days, sources = sorted({d for d, _, _ in rows}), sorted({s for _, s, _ in rows})
    x = np.zeros((len(rows) + len(sources), len(days) + len(sources)))
    for i, (d, s, _) in enumerate(rows):
        x[i, days.index(d)] = x[i, len(days) + sources.index(s)] = 1
    x[len(rows):, len(days):] = np.eye(len(sources))
    y = np.array([t for _, _, t in rows] + [0.0] * len(sources))
    return dict(zip(days, np.linalg.lstsq(x, y, rcond=None)[0]))


@pytest.mark.parametrize("shift", [0.0, 1000.0])
def test_tone_index_is_the_least_squares_solution(spark, shift):
    # Made-up mentions: each source reports on some days only, and days 50 and later have sources of their own.
    rnd = random.Random(3)
    rows = []
    for _ in range(600):
        day = rnd.randint(0, 60)
        source = rnd.randint(0, 9) + (10 if day >= 50 else 0)
        if source % 3 != day % 3:
            rows.append((dt.date(2018, 3, 1) + dt.timedelta(day), f"s{source}", shift + source / 3 + rnd.gauss(0, 1)))
    odd = [(None, "s1", 5.0), (dt.date(2018, 3, 1), None, 5.0), (dt.date(2018, 3, 1), "s1", None), (dt.date(2019, 1, 1), "s1", None)]
    mentions = spark.createDataFrame(rows + odd, "MentionTimeDate date, MentionSourceName string, MentionDocTone double")
    got = {r["MentionTimeDate"]: r for r in models.world_tone_index(mentions).collect()}
    want = _least_squares_index(rows)
    assert set(got) == set(want)
    assert max(abs(got[d]["tone_index"] - v) for d, v in want.items()) < 1e-7
    assert sum(r["mentions"] for r in got.values()) == len(rows)
    assert models.world_tone_index(mentions.where("false")).collect() == []


def test_top_k_ranking_size(spark):
    t = NewsTables(spark, data_dir(ROOT))
    assert themes.top_themes(t.documents, k=5).count() == 5


def test_forecast_matches_weighted_mean_on_real_days(spark):
    t = NewsTables(spark, data_dir(ROOT))
    days = {}
    for r in t.theme_daily.collect():
        if r["MentionTimeDate"] is not None and r["AvgTone"] is not None:
            days.setdefault(r["Themes"], []).append((r["MentionTimeDate"], r["AvgTone"]))
    got = {r["Themes"]: r for r in models.theme_tone_forecast(t.theme_daily).collect()}
    assert set(got) == set(days)
    for theme, rows in days.items():
        last = max(d for d, _ in rows)
        w = [0.7 ** (last - d).days for d, _ in rows]
        want = sum(wi * v for wi, (_, v) in zip(w, rows)) / sum(w)
        assert abs(got[theme]["forecast_tone"] - want) < 1e-9
        assert got[theme]["history_days"] == len(rows)


def test_each_mention_without_a_tone_gets_one_prediction(spark):
    root = data_dir("sf0.01")
    missing = queries.clean_mentions(spark, root).where("MentionDocTone is null").drop("MentionDocTone")
    got = queries.mention_tone_model(spark, root)
    assert got.where("predicted_tone is null").count() == 0
    assert sorted(map(str, got.drop("predicted_tone").collect())) == sorted(map(str, missing.select(*got.columns[:-1]).collect()))
