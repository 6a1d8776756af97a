"""Connected components of a graph held in a table of edges.

Large-star and small-star steps link every node to the smallest node known in
its neighbourhood.  The longest chain shrinks by a constant factor each round,
so the rounds grow with the logarithm of the chain length and need no limit.
Each round is checkpointed to the shared folder, so a lost executor costs one
round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.session import ensure_checkpoint_dir


def _to_smallest(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Link a node's neighbours (only the smaller ones, and itself, or only the larger ones) to the smallest of them all."""
    if smaller_only:
        seen = edges
    else:
        seen = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = seen.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    linked = seen.join(least, "a")
    if smaller_only:
        own = least.select("a", "low")
        return linked.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(own.select("a", F.col("low").alias("b"))).where("a > b").distinct()
    return linked.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """node, component (its smallest node) for every node of ``edges(a, b)``; edges with NULL or equal ends link nothing."""
    ensure_checkpoint_dir(edges.sparkSession)
    current = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    state = None
    while True:
        current = _to_smallest(_to_smallest(current, smaller_only=False), smaller_only=True).checkpoint()
        after = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if after == state:
            break
        state = after
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
