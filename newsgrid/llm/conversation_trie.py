"""Prefix trie of conversations: how many share their first turns, and what that saves.

The trie is built as a van Emde Boas layout is: sequences are cut at half their
depth, the halves above and below the cut are treated alike and at the same
time, and halves join again at the cut.  Going down, the prefix that ends at the
cut passes its name to the turns below it; going up, the turns above the cut
take over the totals below it.  So both take as many passes as the greatest
depth has binary digits, however deep the trie is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsgrid.llm.text import stored


def numbered_turns(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """``conv_id, depth, name, chars, last``: a row per turn, named by its content, and one of depth 0 per conversation."""
    filled = turns.where("conv_id is not null").select(
        "conv_id", "turn", *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    content = F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text")
    small = filled.select("conv_id", "turn", "role", "text", F.unhex(F.md5(content)).alias("name"), F.char_length("text").alias("chars"))
    place = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    rows = small.select("conv_id", F.row_number().over(place).alias("depth"), "name", "chars")
    ids = filled.select("conv_id") if conversations is None else conversations.where("conv_id is not null").select("conv_id").union(filled.select("conv_id"))
    roots = ids.distinct().select("conv_id", F.lit(0).alias("depth"), F.lit(b"").alias("name"), F.lit(0).alias("chars"))
    rows = stored(rows.union(roots), "turns")
    return rows.join(rows.groupBy("conv_id").agg(F.max("depth").alias("last")), "conv_id")


def across_cuts(rows: DataFrame, longest: int, end: str, values: dict[str, Callable[[Column, Column], Column]]) -> DataFrame:
    """Joins halves of ever larger blocks of ``conv_id, depth, last`` rows until each conversation is one block.

    ``end`` tells which row stands for the other half at a cut: ``upper``, the
    last one above it, for every row below, or ``lower``, the first one below it,
    for every row above.  ``values`` says how each column changes, given that
    row's value and its own.
    """
    done = []
    for level in range(longest.bit_length()):
        half = 1 << level
        done.append(rows.where(F.col("last") < half))
        rows = rows.where(F.col("last") >= half).withColumn("block", F.shiftright("depth", level + 1))
        within = F.col("depth") % (2 * half)
        at, changes = (half - 1, within >= half) if end == "upper" else (half, within < half)
        cuts = rows.where(within == at).select("conv_id", "block", *(F.col(c).alias(f"{c}_cut") for c in values))
        changed = {c: F.when(changes & F.col(f"{c}_cut").isNotNull(), f(F.col(f"{c}_cut"), F.col(c))).otherwise(F.col(c)) for c, f in values.items()}
        rows = rows.join(cuts, ["conv_id", "block"], "left").withColumns(changed).drop("block", *(f"{c}_cut" for c in values))
        rows = stored(rows, f"trie-{end}")
    return reduce(DataFrame.unionByName, done, rows)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids under each ``depth, name``, which arrive in order."""
    current, digest, rows = None, None, []

    def table() -> pa.RecordBatch:
        depth, name, found = zip(*rows) if rows else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(depth, pa.int32()), pa.array(name, pa.binary()), pa.array(found, pa.string())], ["depth", "name", "ends_sha256"])

    for batch in batches:
        for depth, name, conv_id in zip(*(batch.column(c).to_pylist() for c in ("depth", "name", "conv_id"))):
            if (depth, name) != current:
                if current:
                    rows.append((*current, digest.hexdigest()))
                current, digest = (depth, name), hashlib.sha256(str(conv_id).encode())
            else:
                digest.update(f",{conv_id}".encode())
        yield table()
        rows = []
    if current:
        rows.append((*current, digest.hexdigest()))
        yield table()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each different sequence of first turns among ``conv_id, turn, role, text``.

    ``conv_id`` is the smallest conversation that starts with the sequence and
    ``depth`` its number of turns; together they name a node.  The others are
    ``parent_conv_id`` (null at the root), ``n_convs`` that start with it,
    ``n_children``, ``n_leaves`` below or at it, ``saved_tokens``, the characters
    of last turns that need not be read again, summed over its subtree, and
    ``ends_sha256`` of the ids of conversations that end there.

    Turns follow each other by number, null first, then by role and text; null
    roles and texts are empty.  Rows without ``conv_id`` belong to no
    conversation and are left out.  ``conversations`` may name further ids, which
    have no turns and end at the root.  Empty tables give no row.

    Nodes shared by many conversations are counted map-side.  Only the digest of
    the ids that end at one node needs them all in order; they pass by one at a
    time.
    """
    rows = numbered_turns(turns, conversations)
    longest = rows.agg(F.max("depth")).first()[0] or 0
    named = across_cuts(rows, longest, "upper", {"name": lambda above, own: F.unhex(F.md5(F.concat(above, own)))})
    groups = stored(named.groupBy("depth", "name").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
                                                       F.max("chars").alias("chars"), F.max("last").alias("deepest")), "nodes")

    # A node's values stand at its smallest member; from there on that member is the smallest of every node on its way.
    values = groups.select("conv_id", "depth", (F.col("deepest") == F.col("depth")).cast("long").alias("n_leaves"),
                           ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"))
    paths = named.join(groups.select("conv_id").distinct(), "conv_id", "left_semi").select("conv_id", "depth", "name", "last")
    placed = paths.join(values, ["conv_id", "depth"], "left").fillna(0, ["n_leaves", "saved_tokens"])
    grafted = across_cuts(placed, longest, "lower", {c: lambda below, own: below + own for c in ("n_leaves", "saved_tokens")})
    totals = grafted.groupBy("depth", "name").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))

    above = paths.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("name").alias("above"))
    parents = groups.select((F.col("depth") + 1).alias("depth"), F.col("name").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    nodes = stored(groups.join(above, ["conv_id", "depth"], "left").join(parents, ["depth", "above"], "left").drop("above"), "trie")
    children = (nodes.where("depth > 0").groupBy(F.col("parent_conv_id").alias("conv_id"), (F.col("depth") - 1).alias("depth"))
                     .agg(F.count(F.lit(1)).alias("n_children")))
    ends = (named.where("depth = last").select("depth", "name", "conv_id").repartition("depth", "name")
                 .sortWithinPartitions("depth", "name", "conv_id").mapInArrow(_digests, "depth int, name binary, ends_sha256 string"))
    found = nodes.join(totals, ["depth", "name"]).join(ends, ["depth", "name"], "left").join(children, ["conv_id", "depth"], "left")
    return found.select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
                        F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"), "n_leaves", "saved_tokens",
                        F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
