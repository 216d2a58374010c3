"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmeans.session import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Links every larger neighbour of a node to the smallest node around it."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Links a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.union(least.select("a", F.col("least").alias("b"))).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``): the smallest node reachable.

    Alternates two steps that re-link neighbours to the smallest node around them until
    nothing changes; the number of rounds grows with the logarithm of the longest path.
    Both steps group before they join, and no step holds a node's neighbours together, so a
    node with very many links is no special case.  Edges with a null end and loops are
    ignored.  Every round is written to the shared folder.
    """
    state = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"), (F.col("a") != F.col("b")).alias("_apart"))
    state = stored(state.where("_apart").drop("_apart").distinct(), "component-links")
    seen = None
    while True:
        mark = state.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == seen or mark[0] == 0:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = mark
        state = stored(_small_star(_large_star(state)), "component-links")
