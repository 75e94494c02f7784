"""Approximate jobs against exact answers computed here by brute force."""

import math
from collections import Counter, defaultdict

from compare import data_dir
from newsgrid.plans import queries

ROOT = "odd"


def test_approx_distinct_events_daily(spark):
    root = data_dir(ROOT)
    exact = defaultdict(set)
    for r in queries.clean_mentions(spark, root).collect():
        if r["MentionTimeDate"] and r["GLOBALEVENTID"] is not None:
            exact[r["MentionTimeDate"]].add(r["GLOBALEVENTID"])
    got = {r[0]: r[1] for r in queries.approx_distinct_events_daily(spark, root).collect()}
    assert set(got) == set(exact)
    errs = [abs(got[d] - len(v)) / len(v) for d, v in exact.items()]
    assert max(errs) <= 0.15 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)


def test_approx_sources_per_theme(spark):
    root = data_dir(ROOT)
    docs = defaultdict(list)
    for r in queries.clean_gkg(spark, root).collect():
        if r["DocumentIdentifier"] is not None and r["Themes"] is not None:
            docs[r["DocumentIdentifier"]].append([p.strip(" ") for p in r["Themes"].split(";") if p.strip(" ")])
    exact = defaultdict(set)
    for m in queries.clean_mentions(spark, root).collect():
        for theme_list in docs.get(m["MentionIdentifier"], []):
            for t in theme_list:
                exact[t]
                if m["MentionSourceName"] is not None:
                    exact[t].add(m["MentionSourceName"])
    got = {r[0]: r[1] for r in queries.approx_sources_per_theme(spark, root).collect()}
    assert set(got) == set(exact)
    errs = [abs(got[t] - len(s)) / max(len(s), 1) for t, s in exact.items()]
    assert max(errs) <= 0.25 and sum(e <= 0.10 for e in errs) >= 0.95 * len(errs)


def test_approx_top_themes(spark):
    root = data_dir(ROOT)
    counts = Counter(r["Themes"] for r in queries.document_themes(spark, root).collect())
    n = sum(counts.values())
    got = {r[0]: r[1] for r in queries.approx_top_themes(spark, root).collect()}
    for t, c in counts.items():
        if c >= 0.002 * n:
            assert t in got
        if c < 0.001 * n:
            assert t not in got
    for t, est in got.items():
        assert abs(est - counts[t]) <= 0.0005 * n


def test_approx_tone_quantiles(spark):
    root = data_dir(ROOT)
    tones = defaultdict(list)
    for r in queries.mention_theme_fact(spark, root).collect():
        if r["MentionDocTone"] is not None:
            tones[r["Themes"]].append(r["MentionDocTone"])
    rows = queries.approx_tone_quantiles(spark, root).collect()
    assert {r["Themes"] for r in rows} == set(tones)
    for r in rows:
        v = sorted(tones[r["Themes"]])
        n = len(v)
        assert r["tones"] == n
        for q, got in ((0.1, r["p10"]), (0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            slack = max(1, 0.01 * n)
            ok = [i + 1 for i, x in enumerate(v) if x == got]
            assert ok and min(abs(p - target) for p in ok) <= slack
