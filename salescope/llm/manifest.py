"""Merkle manifests: one digest for a whole table and a short proof for each of its rows.

Rows are the leaves of a tree per group, and the groups' roots those of one more tree.
Every step up spreads the children of a parent over a column per slot by conditional
aggregates: all columns together hash to the parent, all but the own one are the siblings
that a proof needs. Steps are taken in blocks of neighbouring nodes that are shuffled
once; what remains of each block is a node of the next pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salescope.session import stage

FANOUT = 2
BLOCK = 256  # neighbouring nodes that one pass brings together, at most


def row_digest(values: Sequence[Column]) -> Column:
    """SHA-256, in hex, of one row's values: ``-`` for null, else UTF-8 length, colon and text."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _numbered(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, at, digest, row) with ``place`` in their tree by ``at``, and its ``size``.

    Ranges of rows are counted first and numbered each on its own, so a tree may hold any
    share of them.
    """
    ranged = stage(leaves.repartitionByRange("tree", "at", "digest").withColumn("part", F.spark_partition_id()),
                   "manifest-ranges")
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy("tree", "part").agg(F.count("*").alias("rows")).select(
        "tree", "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"),
        F.sum("rows").over(tree).alias("size"))
    inside = Window.partitionBy("tree", "part").orderBy("at", "digest")
    return ranged.join(parts, ["tree", "part"]) \
        .withColumn("place", F.col("before") + F.row_number().over(inside) - 1).drop("part", "before", "at")


def _climbed(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """``nodes`` with ``block``, its root ``node`` and the ``path`` of siblings up to there."""
    per_block = fanout ** levels
    nodes = nodes.withColumn("block", F.floor(F.col("place") / per_block)).repartition("tree", "block") \
        .withColumn("node", F.col("digest"))
    for level in range(levels):
        width = fanout ** level
        own = F.floor(F.col("place") / width) % fanout
        siblings = Window.partitionBy("tree", "block", F.floor(F.col("place") / (width * fanout)))
        slots = [f"slot{s}" for s in range(fanout)]
        nodes = nodes.withColumns({slot: F.max(F.when(own == s, F.col("node"))).over(siblings)
                                   for s, slot in enumerate(slots)})
        joins = F.col("size") > width  # a single node is left alone
        step = F.struct(F.concat_ws("", *[F.when(own > s, F.col(slot)) for s, slot in enumerate(slots)]).alias("before"),
                        F.concat_ws("", *[F.when(own < s, F.col(slot)) for s, slot in enumerate(slots)]).alias("after"))
        nodes = nodes.withColumns({"node": F.when(joins, F.sha2(F.concat_ws("", *slots), 256)).otherwise(F.col("node")),
                                   f"step{level}": F.when(joins, step)}).drop(*slots)
    steps = [f"step{level}" for level in range(levels)]
    return nodes.withColumn("path", F.array_compact(F.array(*steps))).drop(*steps)


def _rooted(nodes: DataFrame, most: int, fanout: int) -> DataFrame:
    """``nodes`` of trees of up to ``most`` leaves with their tree's ``root`` and the ``path`` to it."""
    levels = 1
    while fanout ** (levels + 1) <= BLOCK:
        levels += 1
    climbed = _climbed(nodes, fanout, levels)
    if most <= fanout ** levels:
        return climbed.withColumnRenamed("node", "root").drop("block")
    tops = stage(climbed.groupBy("tree", "block").agg(
        F.max("node").alias("digest"), F.ceil(F.max("size") / fanout ** levels).alias("size"))
        .withColumnRenamed("block", "place"), "manifest-blocks")
    above = stage(_rooted(tops, -(-most // fanout ** levels), fanout).select(
        "tree", F.col("place").alias("block"), F.col("path").alias("rest"), "root"), "manifest-paths")
    return climbed.drop("node").join(above, ["tree", "block"]) \
        .withColumn("path", F.concat("path", "rest")).drop("block", "rest")


def _planted(leaves: DataFrame, fanout: int) -> DataFrame:
    """(tree, row, root, path) of ``leaves`` (tree, at, digest, row)."""
    nodes = _numbered(leaves)
    most = nodes.agg(F.max("size")).first()[0] or 0
    return _rooted(nodes, most, fanout).select("tree", "row", "root", "path")


def proofs(leaves: DataFrame, group: str = "lang", order: str = "doc_id", fanout: int = FANOUT) -> DataFrame:
    """``leaves`` with ``subroot``, ``root`` and ``path``, the siblings on the way to the root.

    Column ``leaf`` holds each row's digest, for example by :func:`row_digest`. Rows of one
    ``group`` ascend by ``order`` (null first, ties by digest). Every ``fanout`` consecutive
    nodes, or what is left at the end, are hashed to one until one remains: the group's
    subroot. Subroots, by group (null first, then bytewise), lead to the root in the same
    way. Each step of ``path`` holds the hex digests ``before`` and ``after`` the own node.

    Null groups and orders are values like any other, repeated rows stay, and an empty
    table gives an empty one. Other columns pass through, but for those with the names of
    the three added ones.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(f"`{group}`").cast("string")), F.lit(""))
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "path")]
    rows = stage(leaves.select(tree.alias("tree"), F.col(f"`{order}`").alias("at"), F.col("leaf").alias("digest"),
                               F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row")), "manifest-leaves")
    grouped = stage(_planted(rows, fanout), "manifest-groups")
    subroots = grouped.groupBy("tree").agg(F.max("root").alias("digest"))
    top = stage(_planted(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("at"), "digest",
                                         F.struct("tree").alias("row")), fanout)
                .select("row.tree", F.col("root").alias("top"), F.col("path").alias("rest")), "manifest-root")
    return grouped.join(top, "tree").select("row.*", F.col("root").alias("subroot"), F.col("top").alias("root"),
                                            F.concat("path", "rest").alias("path"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``; it equals the true root only for the true leaf."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256, in hex, of the siblings on ``path`` one after another."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)
