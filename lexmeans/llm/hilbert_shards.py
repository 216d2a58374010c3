"""Sharding along a Hilbert curve, so that every shard covers a compact box of the metadata.

Several columns are cut into equal-frequency steps; the steps of a row are the coordinates of
a cell, and the cells are numbered along a Hilbert curve, on which neighbours lie close in
every dimension.  Rows sorted by that number and cut into runs make files whose minimum and
maximum of each column span little: a filter on any of the columns skips most of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmeans.operators.totals import running_totals
from lexmeans.session import stored


def hilbert_index(steps: Sequence[Column], bits: int) -> Column:
    """Position on the Hilbert curve of the cell with coordinates ``steps`` (``bits`` bits each).

    The coordinates are turned into the transposed form of the index, one bit level at a
    time from the top, then Gray-decoded and interleaved.
    """
    n = len(steps)
    moves = F.array(
        *(
            F.struct(F.lit(1 << b).cast("long").alias("bit"), F.lit(i).alias("axis"))
            for b in range(bits - 1, 0, -1)
            for i in range(n)
        )
    )

    def turn(x: Column, move: Column) -> Column:
        below, axis = move["bit"] - 1, move["axis"]
        swap = (x[0].bitwiseXOR(F.get(x, axis))).bitwiseAND(below)
        flipped = F.transform(x, lambda v, j: F.when(j == 0, v.bitwiseXOR(below)).otherwise(v))
        # On the first axis the swap is 0, so one test covers both places.
        swapped = F.transform(x, lambda v, j: F.when((j == 0) | (j == axis), v.bitwiseXOR(swap)).otherwise(v))
        return F.when(F.get(x, axis).bitwiseAND(move["bit"]) != 0, flipped).otherwise(swapped)

    turned = F.aggregate(moves, F.array(*(s.cast("long") for s in steps)), turn)
    gray = F.aggregate(
        turned,
        F.array().cast("array<long>"),
        lambda done, v: F.concat(done, F.array(F.when(F.size(done) == 0, v).otherwise(v.bitwiseXOR(F.get(done, F.size(done) - 1))))),
    )
    levels = F.array(*(F.lit(1 << b).cast("long") for b in range(bits - 1, 0, -1)))

    def undo(x: Column) -> Column:
        last = F.get(x, F.lit(n - 1))
        mask = F.aggregate(
            levels, F.lit(0).cast("long"), lambda t, q: F.when(last.bitwiseAND(q) != 0, t.bitwiseXOR(q - 1)).otherwise(t)
        )
        places = F.array(*(F.struct(F.lit(b).alias("bit"), F.lit(i).alias("axis")) for b in range(bits - 1, -1, -1) for i in range(n)))
        return F.aggregate(
            places,
            F.struct(F.lit(0).cast("long").alias("index"), mask.alias("mask")),
            lambda acc, p: F.struct(
                (acc["index"] * 2 + F.call_function("shiftright", F.get(x, p["axis"]).bitwiseXOR(acc["mask"]), p["bit"]).bitwiseAND(F.lit(1).cast("long"))).alias("index"),
                acc["mask"].alias("mask"),
            ),
            lambda acc: acc["index"],
        )

    # A one-element array binds the decoded coordinates, which are used several times.
    return F.get(F.transform(F.array(gray), undo), F.lit(0))


def _as_number(df: DataFrame, name: str, common: int) -> Column:
    """The column as a number in its own sort order; strings by 7 bytes after their common start."""
    if dict(df.dtypes)[name] == "string":
        part = F.substring(F.encode(F.col(name), "utf-8"), common + 1, 7)
        return F.conv(F.rpad(F.hex(part), 14, "0"), 16, 10).cast("double")
    return F.col(name).cast("double")


def quantised(df: DataFrame, dimensions: Sequence[str], bits: int) -> DataFrame:
    """Adds ``_step0, _step1, ...``: each dimension's step, 0 to ``2**bits - 1``; null is step 0.

    Bounds are approximate quantiles over all rows, so each step holds about as many rows
    as the next, unless one value fills several.
    """
    texts = [d for d in dimensions if dict(df.dtypes)[d] == "string"]
    common = dict.fromkeys(dimensions, 0)
    if texts:
        ends = df.agg(*(F.encode(f(t), "utf-8").alias(f"{n}_{i}") for i, t in enumerate(texts) for n, f in (("a", F.min), ("z", F.max)))).first()
        for i, t in enumerate(texts):
            a, z = ends[f"a_{i}"] or b"", ends[f"z_{i}"] or b""
            common[t] = next((k for k, (x, y) in enumerate(zip(a, z)) if x != y), min(len(a), len(z)))
    numbers = df.withColumns({f"_number{i}": _as_number(df, d, common[d]) for i, d in enumerate(dimensions)})
    cuts = [k / (1 << bits) for k in range(1, 1 << bits)]
    bounds = numbers.agg(*(F.percentile_approx(f"_number{i}", cuts, 10_000).alias(str(i)) for i in range(len(dimensions)))).first()

    def step(number: Column, bounds: Sequence[float]) -> Column:
        passed = F.size(F.filter(F.array(*(F.lit(float(b)) for b in bounds)), lambda b: b < number))
        return F.when(number.isNull() | F.lit(not bounds), 0).otherwise(passed).cast("long")

    steps = {f"_step{i}": step(F.col(f"_number{i}"), bounds[i] or []) for i in range(len(dimensions))}
    return numbers.withColumns(steps).drop(*(f"_number{i}" for i in range(len(dimensions))))


def shard_rows(
    rows: DataFrame, dimensions: Sequence[str], shards: int, ties: Sequence[str], size: str | None = None, bits: int = 5, group: str | None = None
) -> DataFrame:
    """Adds ``curve`` (place on the curve), ``shard`` (0 to ``shards - 1``) and ``slot`` (place in it).

    Without ``size`` the shards' row counts differ by one at most; with it, the runs are cut
    where the sum of that column passes equal parts, so the sums differ by one row at most.
    ``ties`` orders rows of one cell.  Rows with one value of ``group`` lie together, at the least
    of their places, so that only a border between shards can part them.  Pass narrow rows: they
    are sorted and written once.  All columns of ``rows`` stay; the three new names must be free.
    """
    wanted = [F.col(d).alias(f"axis{i}") for i, d in enumerate(dimensions)]
    packed = rows.select(F.struct("*").alias("row"), *wanted)
    steps = quantised(packed, [f"axis{i}" for i in range(len(dimensions))], bits)
    curve = hilbert_index([F.col(f"_step{i}") for i in range(len(dimensions))], bits)
    placed = stored(steps.select("row", curve.alias("curve")), "curve-places")
    if group:
        spread = placed.groupBy(F.col("row")[group].alias("group")).agg(F.min("curve").alias("least"), F.max("curve").alias("most"))
        apart = spread.where("least < most").select("group", "least")
        placed = placed.join(apart, F.col("row")[group] == F.col("group"), "left").select("row", F.coalesce("least", "curve").alias("curve"))
    weighted = placed.select(
        "row", "curve", F.lit(1).cast("long").alias("one"), (F.col("row")[size] if size else F.lit(1)).cast("long").alias("weight")
    )
    order = [F.col("curve"), *(F.col("row")[t] for t in ([group] if group else []) + list(ties))]
    totals = running_totals(weighted, order, {"rank": "one", "before": "weight"})
    total = weighted.agg(F.sum("weight")).first()[0]
    shard = F.least(F.floor(F.col("before") * shards / F.lit(max(total or 0, 1))), F.lit(shards - 1)).cast("int")
    sharded = stored(totals.withColumn("shard", shard), "shards")
    firsts = sharded.groupBy("shard").agg(F.min("rank").alias("first"))
    return sharded.join(F.broadcast(firsts), "shard").select("row.*", "curve", "shard", (F.col("rank") - F.col("first")).alias("slot"))
