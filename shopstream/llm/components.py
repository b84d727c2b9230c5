"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.session import ensure_checkpoint_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array(
        F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
        F.struct(F.col("b").alias("u"), F.col("a").alias("v")))).alias("e")).select("e.*")


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` holds ids ``a`` and ``b``; the result holds ``node`` and ``root``
    for every node that is not its own root.  Large-star and small-star steps
    alternate until the edges form stars around the smallest nodes: each step
    takes one minimum per node (combined before the shuffle) and never gathers
    the neighbours of a node.  Every round is cut by a reliable checkpoint.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.distinct().checkpoint()
    mark = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = now
        # Large star: every larger neighbour of u moves to the smallest node next to u.
        near = _both_ways(edges)
        lowest = near.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = near.where("v > u").join(lowest, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        # Small star: u and its smaller neighbours move to the smallest of them.
        large = large.where("a <> b").distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
            F.struct(F.col("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
        edges = small.where("a <> b").distinct().checkpoint()
