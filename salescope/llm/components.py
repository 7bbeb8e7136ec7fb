"""Connected components of a large graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salescope.session import stage


def _smallest_neighbour(links: DataFrame) -> DataFrame:
    """For each node with links to smaller or larger nodes, the smallest of them and itself."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a and b, same type, no nulls).

    ``root`` is the smallest node that can be reached. Alternates two rewrites until the
    links no longer change: each node hands its larger neighbours to the smallest
    neighbour, then its smaller ones. A chain of n nodes takes about log n rounds.
    Minimums are pre-aggregated and the join back splits skewed nodes, so a node may
    hold any share of the links. Joins merge sorted rows, so that no table of nodes goes
    through the driver. Each round is stored in the shared folder.
    """
    links = stage(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    seen = None
    while True:
        both = _both_ways(links)
        large = both.join(_smallest_neighbour(both).hint("merge"), "a").where("b > a") \
            .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        roots = _smallest_neighbour(large)
        small = large.join(roots.hint("merge"), "a").where("b <> root") \
            .select(F.col("b").alias("a"), F.col("root").alias("b")) \
            .union(roots.select("a", F.col("root").alias("b"))).where("a <> b").distinct()
        links = stage(small, "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == seen:
            break
        seen = now
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.union(stars.select(F.col("root").alias("node"), "root").distinct())
