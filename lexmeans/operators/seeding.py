"""Starting centroids sampled from the points by their squared distance.

A few rounds over the points choose candidates: each round takes about ``2 * k`` points of
every group, the likelier the farther they lie from those already taken.  The candidates,
weighted by the number of points nearest to them, are then reduced to ``k`` by the same rule.
Chance comes from hashes of the points, so a repeated run chooses the same ones.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexmeans.operators.clustering import nearest_of


def _reduced(vectors: np.ndarray, weights: np.ndarray, k: int, seed: int) -> list[int]:
    """Places of ``k`` of the ``vectors``, each drawn by weight and squared distance to those before."""
    pick = np.random.default_rng(seed)
    chosen = [int(pick.choice(len(vectors), p=weights / weights.sum()))]
    nearest = ((vectors - vectors[chosen[0]]) ** 2).sum(axis=1)
    while len(chosen) < k and (nearest * weights).any():
        shares = nearest * weights
        chosen.append(int(pick.choice(len(vectors), p=shares / shares.sum())))
        nearest = np.minimum(nearest, ((vectors - vectors[chosen[-1]]) ** 2).sum(axis=1))
    return chosen


def sample_seeds(points: DataFrame, k: int, group: str = "dataset", rounds: int = 5, seed: int = 42) -> DataFrame:
    """``(group, cluster_id, centroid)``: up to ``k`` different points of each group.

    A group with fewer different points gets all of them.  Equal points count as often as they
    occur.  Only candidates reach the driver: about ``2 * k`` for each group and round.  Rounds
    go on beyond ``rounds`` while a group has fewer than ``k`` candidates and points left.
    """
    spark = points.sparkSession
    schema = T.StructType(
        [points.schema[group], T.StructField("cluster_id", T.IntegerType()), T.StructField("centroid", T.ArrayType(T.DoubleType()))]
    )
    weighted = points.groupBy(group, "features").agg(F.count(F.lit(1)).alias("weight")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        first = weighted.groupBy(group).agg(F.min(F.struct(F.xxhash64("features", F.lit(seed)), "features")).alias("first"))
        candidates = {r[0]: [r[1]] for r in first.select(group, "first.features").collect()}
        done = 0
        while True:
            near = nearest_of(weighted, {g: dict(enumerate(vectors)) for g, vectors in candidates.items()}, group)
            spread = F.col("weight") * F.col("distance") * F.col("distance")
            left = near.groupBy(group).agg(F.sum(spread).alias("left"))
            # Rounded: sums may differ in their last digits from run to run.
            costs = {r[0]: float(f"{r[1]:.9g}") for r in left.collect()}
            short = any(cost > 0 and len(candidates[g]) < k for g, cost in costs.items())
            if not any(costs.values()) or (done >= rounds and not short):
                break
            chance = F.shiftrightunsigned(F.xxhash64("features", F.lit(seed + 1 + done)), 11) / F.lit(float(1 << 53))
            shares = spark.createDataFrame(list(costs.items()), T.StructType([points.schema[group], T.StructField("left", T.DoubleType())]))
            taken = near.join(F.broadcast(shares), group).where(chance * F.col("left") < 2 * k * spread)
            for g, vector in sorted(taken.select(group, "features").collect()):
                candidates[g].append(vector)
            done += 1
        members = {(r[0], r[1]): r[2] for r in near.groupBy(group, "cluster_id").agg(F.sum("weight")).collect()}
    finally:
        weighted.unpersist()
    seeds = []
    for g, vectors in sorted(candidates.items()):
        weights = np.array([members.get((g, i), 0) for i in range(len(vectors))], dtype=float)
        chosen = _reduced(np.array(vectors, dtype=float), weights, k, seed)
        seeds += [(g, number, vectors[i]) for number, i in enumerate(chosen, 1)]
    return spark.createDataFrame(seeds, schema)
