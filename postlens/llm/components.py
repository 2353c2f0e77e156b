"""Connected components of a graph given as edges, without gathering any component."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.storage import materialize


def _links_to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Tie each node's neighbours (only the larger ones, or only the smaller ones and itself) to the least among them."""
    if larger_only:
        around = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = around.groupBy("a").agg(F.least(F.min("b"), F.min("a")).alias("least"))
    tied = around.join(least, "a")
    if larger_only:
        out = tied.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        out = tied.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(least.select("a", F.col("least").alias("b")))
    return out.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame, max_steps: int = 60) -> DataFrame:
    """node and component (its least reachable node) for every node of ``edges`` (a, b).

    Each step ties neighbours to the least node they share, larger ones first, then smaller
    ones; components turn into stars in a number of steps that grows with the logarithm of
    their size. Loops and repeated edges change nothing.
    """
    now = materialize(edges.where(F.col("a") != F.col("b")).select("a", "b").distinct(), "components")
    state = None
    for _ in range(max_steps):
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == state:
            break
        state = mark
        now = materialize(_links_to_least(_links_to_least(now, True), False), "components")
    else:
        raise RuntimeError(f"components did not settle in {max_steps} steps")
    nodes = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.unionAll(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
