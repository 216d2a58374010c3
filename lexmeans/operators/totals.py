"""Running totals over a whole table, in any order of its rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexmeans.session import stored


def running_totals(rows: DataFrame, order: Sequence[Column], weights: Mapping[str, str]) -> DataFrame:
    """Adds, for each ``weights`` item ``name: column``, the column's sum over all earlier rows.

    ``order`` names the sort order; rows equal in it follow each other in any order.  The
    rows are range-partitioned (sampled bounds, so partitions stay even; rows with equal
    keys are split by their place in the input), summed inside each partition, and
    shifted by the totals of the partitions before it: one small row per partition is all
    that comes together.
    """
    keys = [column.alias(f"order{i}") for i, column in enumerate(order)]
    sort = [*(f"order{i}" for i in range(len(keys))), "place"]
    # Each row travels as one value, so that its columns may have any names.
    own = [F.col(c).alias(f"weight{i}") for i, c in enumerate(weights.values())]
    keyed = rows.select(F.struct("*").alias("row"), *own, *keys, F.monotonically_increasing_id().alias("place"))
    tagged = (
        keyed.repartitionByRange(*sort)
        .sortWithinPartitions(*sort)
        .drop(*sort)
        .withColumn("tag", F.monotonically_increasing_id())
        .withColumn("part", F.shiftrightunsigned("tag", 33))
    )
    tagged = stored(tagged, "sorted-rows")
    numbers = range(len(weights))
    parts = tagged.groupBy("part").agg(*(F.sum(f"weight{i}").alias(f"sum{i}") for i in numbers))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", *(F.coalesce(F.sum(f"sum{i}").over(before), F.lit(0)).alias(f"start{i}") for i in numbers))
    inside = Window.partitionBy("part").orderBy("tag").rowsBetween(Window.unboundedPreceding, -1)
    sums = [F.col(f"start{i}") + F.coalesce(F.sum(f"weight{i}").over(inside), F.lit(0)) for i in numbers]
    return tagged.join(F.broadcast(starts), "part").select("row.*", *(s.alias(n) for s, n in zip(sums, weights)))
