"""Graph jobs: connected stories and source influence as iterated DataFrame
joins, and communities of the leading themes.

Each iteration is a join plus an aggregation, and each round's vertex table
is written as Parquet under the shared checkpoint folder and read back.  That
cuts the lineage every round, so the plan never grows with the number of
rounds (a round's plan refers to the previous table more than once, so an
uncut plan would grow geometrically), and a lost executor recomputes at most
one round.  The loops stop when a round changes nothing; the only values
that reach the driver are per-round scalars (rows changed, rank moved).
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsgrid.plans import storage


class _Rounds:
    """Stores each round's table under one fresh folder of the shared checkpoint folder."""

    def __init__(self, spark: SparkSession, job: str):
        self.spark = spark
        self.folder = storage.new_run_dir(spark, job)
        self.round = 0

    def keep(self, df: DataFrame) -> DataFrame:
        self.round += 1
        path = f"{self.folder}/round={self.round}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)


def linked_components(links: DataFrame) -> DataFrame:
    """Components of an undirected graph given as links ``(a, b)``: ``(node, label)`` for every linked node.

    The label is the component's smallest node.  Two steps alternate until no
    link changes: every node passes its larger neighbours on to its smallest
    one, then its smaller neighbours.  The number of rounds grows with the
    logarithm of the component's size, however long its chains are.
    """
    rounds = _Rounds(links.sparkSession, "components")
    edges = rounds.keep(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("label")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct())
        before = state
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        edges = rounds.keep(large)
        low = edges.groupBy("u").agg(F.min("v").alias("low"))
        small = edges.join(low, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = rounds.keep(small.unionByName(low.select("u", F.col("low").alias("v"))).distinct())


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Components of a bipartite graph given as ``(group, node)`` edges: ``(node, label)`` for every node.

    Two nodes are linked when they share a group; linking each to the group's
    smallest node joins the same nodes.  The label is the smallest node of the
    component.
    """
    low = edges.groupBy("group").agg(F.min("node").alias("b"))
    labels = linked_components(edges.join(low, "group").select(F.col("node").alias("a"), "b"))
    return nodes.select("node").distinct().join(labels, "node", "left").select("node", F.coalesce("label", "node").alias("label"))


def story_clusters(mentions: DataFrame) -> DataFrame:
    """Events grouped into stories: linked when one document mentions both, transitively."""
    ids = mentions.where(F.col("GLOBALEVENTID").isNotNull()).select(F.col("GLOBALEVENTID").alias("node"))
    edges = (mentions.where(F.col("GLOBALEVENTID").isNotNull() & F.col("MentionIdentifier").isNotNull())
                     .select(F.col("MentionIdentifier").alias("group"), F.col("GLOBALEVENTID").alias("node")))
    labels = connected_components(edges, ids)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "label")
                  .select(F.col("node").alias("GLOBALEVENTID"), F.col("label").alias("cluster_id"), "cluster_size"))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """PageRank over weighted edges ``(src, dst, weight)``; dangling rank is spread evenly.

    Each round stores the new ranks next to the previous ones; one small
    aggregate over the stored round yields both the dangling mass for the next
    round and the L1 change, which shrinks by ``damping`` each round until it is
    under ``tol``.  Returns ``(node, rank)`` with ranks summing to 1.
    """
    rounds = _Rounds(edges.sparkSession, "pagerank")
    edges = rounds.keep(edges)
    out_w = edges.groupBy("src").agg(F.sum("weight").alias("W"))
    v = rounds.keep(nodes.select("node").distinct()
                    .join(out_w.select(F.col("src").alias("node"), F.lit(True).alias("has_out")), "node", "left")
                    .select("node", F.coalesce("has_out", F.lit(False)).alias("has_out")))
    n = v.count()
    if n == 0:
        return v.select("node", F.lit(0.0).alias("rank"))
    links = rounds.keep(edges.join(out_w, "src").select("src", "dst", (F.col("weight") / F.col("W")).alias("p")))
    ranks = v.withColumn("rank", F.lit(1.0 / n))
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("rank")).first()[0] or 0.0
    moved = tol
    while moved >= tol:
        contrib = (links.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
                        .groupBy("dst").agg(F.sum(F.col("rank") * F.col("p")).alias("c")))
        base = (1.0 - damping) / n + damping * dangling / n
        new = rounds.keep(
            v.join(contrib.withColumnRenamed("dst", "node"), "node", "left")
             .join(ranks.select("node", F.col("rank").alias("old")), "node")
             .select("node", "has_out", (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank"),
                     "old"))
        stats = new.agg(F.sum(F.when(~F.col("has_out"), F.col("rank"))).alias("d"),
                        F.sum(F.abs(F.col("rank") - F.col("old"))).alias("moved")).first()
        ranks = new.select("node", "has_out", "rank")
        dangling, moved = stats["d"] or 0.0, stats["moved"]
    return ranks.select("node", "rank")


def source_rank(first_mentions: DataFrame, first_reports: DataFrame) -> DataFrame:
    """Source influence: each other source covering an event links to the event's first reporter.

    ``first_mentions`` has one row per event and source.
    """
    firsts = first_reports.select("GLOBALEVENTID", F.col("first_source").alias("dst"))
    edges = (first_mentions.select("GLOBALEVENTID", F.col("MentionSourceName").alias("src")).join(firsts, "GLOBALEVENTID")
                           .where(F.col("src") != F.col("dst"))
                           .groupBy("src", "dst").agg(F.count(F.lit(1)).cast("double").alias("weight")))
    nodes = first_mentions.select(F.col("MentionSourceName").alias("node"))
    return pagerank(nodes, edges).select(F.col("node").alias("MentionSourceName"), "rank")


def _settle(excess: np.ndarray) -> np.ndarray:
    """Moves nodes one at a time to the group they are most tied to, until no move gains anything.

    Every move raises the total excess within groups, so the moves come to an end.
    """
    n = len(excess)
    groups = np.arange(n)
    least = 1e-9 * np.abs(excess).sum()
    moved = True
    while moved:
        moved = False
        for i in range(n):
            ties = np.bincount(groups, weights=excess[i], minlength=n)
            best = int(ties.argmax())
            if ties[best] > ties[groups[i]] + least:
                groups[i], moved = best, True
    return groups


def communities(weights: np.ndarray) -> np.ndarray:
    """Groups the nodes of a symmetric weight matrix; returns each node's group number.

    A pair counts by how far its weight exceeds what the two nodes' totals
    would give by chance, so common nodes do not draw all others in.  Groups
    found are then treated as nodes themselves until none merge.
    """
    degree = weights.sum(axis=1)
    excess = weights - np.outer(degree, degree) / max(degree.sum(), 1.0)
    np.fill_diagonal(excess, 0.0)
    groups = np.arange(len(weights))
    while True:
        _, merged = np.unique(_settle(excess), return_inverse=True)
        groups = merged[groups]
        if len(excess) == merged.max(initial=-1) + 1:
            return groups
        member = np.eye(merged.max() + 1)[merged]
        excess = member.T @ excess @ member
        np.fill_diagonal(excess, 0.0)


def theme_communities(cooccurrence: DataFrame) -> DataFrame:
    """Communities of leading themes that appear together more often than by chance.

    The co-occurrence table counts documents over the whole feed; it has one
    row per pair of leading themes, so its size is bounded by the ranking and
    the grouping runs on that small matrix.  Returns each theme with its
    community (named after the member with most shared documents), the
    community's size and the theme's number of shared documents.
    """
    pairs = cooccurrence.collect()
    names = sorted({r["theme_a"] for r in pairs} | {r["theme_b"] for r in pairs})
    slot = {name: i for i, name in enumerate(names)}
    weights = np.zeros((len(names), len(names)))
    for r in pairs:
        a, b = slot[r["theme_a"]], slot[r["theme_b"]]
        weights[a, b] = weights[b, a] = r["documents"]
    degree = weights.sum(axis=1)
    members = defaultdict(list)
    for i, group in enumerate(communities(weights)):
        members[group].append(i)
    rows = [(names[i], names[max(found, key=lambda j: (degree[j], -j))], len(found), float(degree[i]))
            for found in members.values() for i in found]
    return cooccurrence.sparkSession.createDataFrame(
        rows, "Themes string, community string, community_size bigint, weighted_degree double")
