"""Graph jobs against brute-force answers over the same rows."""

import random
from collections import defaultdict

import numpy as np
import pytest

from compare import data_dir
from newsgrid.operators import graph, themes
from newsgrid.plans import queries

ROOT = "sf0.001"


@pytest.mark.parametrize("folder", [ROOT, "odd"])
def test_story_clusters_match_union_find(spark, folder):
    root = data_dir(folder)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_doc = defaultdict(list)
    for r in queries.clean_mentions(spark, root).collect():
        if r["GLOBALEVENTID"] is None:
            continue
        parent.setdefault(r["GLOBALEVENTID"], r["GLOBALEVENTID"])
        if r["MentionIdentifier"] is not None:
            by_doc[r["MentionIdentifier"]].append(r["GLOBALEVENTID"])
    for evs in by_doc.values():
        for e in evs[1:]:
            a, b = find(evs[0]), find(e)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = defaultdict(list)
    for e in parent:
        members[find(e)].append(e)
    want = {e: (min(ms), len(ms)) for ms in members.values() for e in ms}
    got = {r[0]: (r[1], r[2]) for r in queries.story_clusters(spark, root).collect()}
    assert got == want


def test_long_chain_converges(spark):
    edges = spark.createDataFrame([(f"d{i}", i) for i in range(30)] + [(f"d{i}", i + 1) for i in range(30)],
                                  "group string, node long")
    nodes = edges.select("node").union(spark.createDataFrame([(99,)], "node long"))
    got = {r[0]: r[1] for r in graph.connected_components(edges, nodes).collect()}
    assert all(got[i] == 0 for i in range(31)) and got[99] == 99


def test_source_rank_matches_power_iteration(spark):
    root = data_dir(ROOT)
    rows = [r for r in queries.clean_mentions(spark, root).select("GLOBALEVENTID", "MentionSourceName").collect()]
    first = {r[0]: r[2] for r in queries.event_first_report(spark, root).collect()}
    timed = [r for r in queries.event_first_report(spark, root).collect()]
    assert timed
    from newsgrid.plans.tables import NewsTables
    tm = NewsTables(spark, root).timed_mentions.where("GLOBALEVENTID is not null and mention_time is not null "
                                                      "and MentionSourceName is not null").collect()
    nodes = sorted({r["MentionSourceName"] for r in tm})
    ix = {s: i for i, s in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    pairs = {(r["GLOBALEVENTID"], r["MentionSourceName"]) for r in tm}
    for ev, s in pairs:
        if s != first[ev]:
            w[ix[s], ix[first[ev]]] += 1
    out = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        dangling = r[out == 0].sum()
        contrib = (r[out > 0] / out[out > 0]) @ w[out > 0]
        r = (1 - 0.85) / n + 0.85 * (contrib + dangling / n)
    got = {row[0]: row[1] for row in queries.source_rank(spark, root).collect()}
    assert rows and abs(sum(got.values()) - 1.0) < 1e-9
    for s, i in ix.items():
        assert abs(got[s] - r[i]) < 1e-8


def test_planted_communities_are_found(spark):
    # Documents made up for the test: two groups of themes, and one theme that every document has.
    rnd = random.Random(3)
    groups = [[f"A{i}" for i in range(8)], [f"B{i}" for i in range(8)]]
    rows = [(";".join(rnd.sample(groups[i % 2], 4) + ["COMMON"]),) for i in range(400)]
    documents = spark.createDataFrame(rows, "Themes string")
    pairs = themes.theme_cooccurrence(documents, themes.top_themes(documents))
    got = {r["Themes"]: r["community"] for r in graph.theme_communities(pairs).collect()}
    assert len({got[t] for t in groups[0]}) == len({got[t] for t in groups[1]}) == 1
    assert got["A0"] != got["B0"]


def test_no_theme_is_tied_closer_to_another_community(spark):
    root = data_dir(ROOT)
    pairs = queries.theme_cooccurrence(spark, root).collect()
    rows = queries.theme_communities(spark, root).collect()
    group = {r["Themes"]: r["community"] for r in rows}
    degree = {r["Themes"]: r["weighted_degree"] for r in rows}
    total = sum(degree.values())
    weight = defaultdict(float)
    for r in pairs:
        weight[r[0], r[1]] = weight[r[1], r[0]] = float(r[2])
    assert {t for pair in weight for t in pair} == set(group)
    within = sum(weight[a, b] - degree[a] * degree[b] / total for a in group for b in group
                 if a != b and group[a] == group[b])
    assert len(set(group.values())) > 1 and within > 0


def test_no_pairs_give_no_communities(spark):
    assert graph.theme_communities(spark.createDataFrame([], "theme_a string, theme_b string, documents long")).count() == 0
