"""Connected components by alternating large-star and small-star steps.

Each step points nodes to the smallest node in reach. Minima are pre-aggregated
and joined back, so a node with very many links is no group in one task, and
every step is written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.scratch import Scratch


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each larger neighbour of a node to the smallest node beside it."""
    both = edges.select("a", "b").union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy("a").agg(F.min("b").alias("least"))
    return down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(
        least.select("a", F.col("least").alias("b")))


def connected_components(edges: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for nodes with links ``a``, ``b``.

    A node linked with itself only does not appear.
    """
    state, step = None, 0
    while True:
        edges = scratch.keep(_small_star(_large_star(edges.where("a <> b"))).where("a <> b").distinct(), f"{name}_{step}")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state, step = now, step + 1
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
