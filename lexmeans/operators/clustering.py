"""Nearest-centroid assignment, cluster sums and seeded k-means.

Points carry a group column (a data set, a run, ...) and ``features ARRAY<DOUBLE>``;
centroids are ``(group, cluster_id, centroid)``.  A group's centroids travel as one
row holding ``array<struct<cluster_id, centroid>>`` that is joined to the points by
group.  Centroid sets are small (k vectors per group), so the join is a broadcast and
the points are never shuffled for assignment; if a centroid table ever grows past the
broadcast limit, points are salted across many tasks instead of hashing a whole group
into one.

Semantics shared by every operator:

* distance is Euclidean; the nearest centroid wins, exact ties go to the lowest id;
* an update replaces each centroid that received points by their exact mean (sums over
  all points divided by the count, independent of partitioning);
* a centroid that receives no point is dropped for good; ids never change.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexmeans.functions.vectors import (
    coordinate_sums,
    nearest_centroid,
    scored_centroids,
)
from lexmeans.session import BROADCAST_BYTE_LIMIT

CENTROID_STRUCT = T.StructType(
    [
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("centroid", T.ArrayType(T.DoubleType())),
    ]
)
CENTROID_ARRAY = T.ArrayType(CENTROID_STRUCT)

# Number of copies of each centroid set when points must be salted instead of broadcast.
SALT_BUCKETS = 64


def centroid_sets(centroids: DataFrame, group: str) -> DataFrame:
    """``(group, centroids)`` with one array of ``struct<cluster_id, centroid>`` per group."""
    return centroids.groupBy(group).agg(
        F.collect_list(F.struct(F.col("cluster_id").cast("int").alias("cluster_id"), "centroid")).alias("centroids")
    )


def attach_centroid_sets(points: DataFrame, sets: DataFrame, group: str) -> DataFrame:
    """Join each point to its group's centroid set.

    Broadcast when the bytes of all centroids, counted first, are within the limit;
    otherwise each set is copied into ``SALT_BUCKETS`` salted rows and points
    pick a bucket by a hash of their own values, so no task receives a whole group.
    """
    # Eight bytes for each coordinate, and as much as four of them for what holds a centroid.
    numbers = F.aggregate("centroids", F.lit(0).cast("long"), lambda n, c: n + F.size(c["centroid"]) + 4)
    if 8 * (sets.select(F.sum(numbers)).first()[0] or 0) <= BROADCAST_BYTE_LIMIT:
        return _checked(points.join(F.broadcast(sets), group, "left"), group)
    salted_sets = sets.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))))
    salted_points = points.withColumn(
        "_salt", F.pmod(F.xxhash64(*points.columns), F.lit(SALT_BUCKETS)).cast("int")
    )
    return _checked(salted_points.join(salted_sets, [group, "_salt"], "left").drop("_salt"), group)


def _checked(attached: DataFrame, group: str) -> DataFrame:
    """Fails the job on a point without centroids or with other dimensions than theirs."""
    name = F.coalesce(F.col(group).cast("string"), F.lit("null"))
    fits = F.forall("centroids", lambda c: F.size(c["centroid"]) == F.size("features"))
    return attached.withColumn(
        "centroids",
        F.when(F.col("centroids").isNull(), F.raise_error(F.concat(F.lit("no centroids for group "), name)))
        .when(~fits, F.raise_error(F.concat(F.lit("dimensions of a point and a centroid differ in group "), name)))
        .otherwise(F.col("centroids")),
    )


def assign_clusters(points: DataFrame, centroids: DataFrame, group: str = "dataset") -> DataFrame:
    """Every point with ``cluster_id`` and ``distance`` of its nearest centroid."""
    attached = attach_centroid_sets(points, centroid_sets(centroids, group), group)
    best = nearest_centroid(F.col("features"), F.col("centroids")).alias("best")
    return attached.select(*points.columns, best).select(
        *points.columns, F.col("best.cluster_id").alias("cluster_id"), F.col("best.distance").alias("distance")
    )


def centroid_distances(points: DataFrame, centroids: DataFrame, group: str = "dataset") -> DataFrame:
    """One row per point and centroid of its group: point columns, ``cluster_id``, ``distance``."""
    attached = attach_centroid_sets(points, centroid_sets(centroids, group), group)
    scored = attached.select(*points.columns, F.explode(scored_centroids(F.col("features"), F.col("centroids"))).alias("s"))
    return scored.select(*points.columns, F.col("s.cluster_id").alias("cluster_id"), F.col("s.distance").alias("distance"))


def nearest_two(points: DataFrame, centroids: DataFrame, group: str = "dataset") -> DataFrame:
    """Point columns plus ``cluster_id``, ``nearest`` and ``second`` (null with one centroid)."""
    attached = attach_centroid_sets(points, centroid_sets(centroids, group), group)
    ranked = F.array_sort(scored_centroids(F.col("features"), F.col("centroids")))
    return attached.select(*points.columns, ranked.alias("r")).select(
        *points.columns,
        F.col("r")[0]["cluster_id"].alias("cluster_id"),
        F.col("r")[0]["distance"].alias("nearest"),
        F.get(F.col("r"), 1)["distance"].alias("second"),
    )


def max_dimension(df: DataFrame, column: str) -> int:
    """Largest array length in ``column`` (a small job over a small table)."""
    return df.select(F.max(F.size(column))).first()[0] or 0


def cluster_sums(assigned: DataFrame, group: str = "dataset", dims: int | None = None) -> DataFrame:
    """``(group, cluster_id, total, n)``: element-wise sum and count of each cluster's points."""
    if dims is None:
        dims = max_dimension(assigned, "features")
    sums = assigned.groupBy(group, "cluster_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.size("features")).alias("_d"),
        *[s.alias(f"_s{i}") for i, s in enumerate(coordinate_sums("features", dims))],
    )
    total = F.slice(F.array(*[F.col(f"_s{i}") for i in range(dims)]), F.lit(1), F.col("_d"))
    return sums.select(group, "cluster_id", total.alias("total"), "n")


def update_centroids(assigned: DataFrame, group: str = "dataset", dims: int | None = None) -> DataFrame:
    """``(group, cluster_id, centroid, members)``: exact means of the non-empty clusters."""
    sums = cluster_sums(assigned, group, dims)
    return sums.select(
        group,
        "cluster_id",
        F.transform("total", lambda x: x / F.col("n")).alias("centroid"),
        F.col("n").alias("members"),
    )


def kmeans_step(points: DataFrame, centroids: DataFrame, group: str = "dataset") -> DataFrame:
    """One Lloyd iteration: assignment, then exact means; empty clusters drop out."""
    return update_centroids(assign_clusters(points, centroids, group), group)


# ----------------------------------------------------------------------------- the loop


@dataclass
class KMeansRun:
    """What a k-means loop produced, all of it small (k rows per group and iteration)."""

    group_type: T.DataType
    # (group, iteration, cluster_id, centroid, members) for every completed iteration
    history: list[tuple] = field(default_factory=list)
    # (group, iteration, sse, clusters)
    costs: list[tuple] = field(default_factory=list)
    # group -> number of iterations run
    iterations: dict = field(default_factory=dict)
    # group -> {cluster_id: centroid} after the last iteration
    final: dict = field(default_factory=dict)


def run_kmeans(
    points: DataFrame,
    seeds: DataFrame | dict,
    iterations: int | dict,
    group: str = "dataset",
    *,
    data: dict | None = None,
    start_iteration: int | dict = 0,
    until_stable: bool = False,
    stop_at_fixed_point: bool = True,
    on_iteration: Callable[[int, dict], None] | None = None,
    held: bool = False,
    errors: bool = True,
) -> KMeansRun:
    """Seeded k-means per group for a fixed number of iterations (or until stable).

    ``points`` has ``group`` and ``features``; ``seeds`` is a centroid table or a dict
    ``{group: {cluster_id: vector}}``.  ``iterations`` and ``start_iteration`` may be
    per-group dicts.  Each iteration is one Spark job over the persisted points: the
    current centroids travel with the task as data, each task assigns its points with
    vectorized numpy and emits partial sums, the merged aggregate returns k rows per
    group, and a fresh plan is built for the next iteration, so lineage never grows.  Only
    centroids, counts and errors reach the driver, never points.

    Several sets of centroids can share points: ``seeds`` then has a key for each set, and
    ``data`` names the group whose points it clusters.  Every point is held once.

    With ``until_stable`` a group stops after the first iteration (from the second on)
    in which no point changed cluster; ``iterations`` is then the cap.  Otherwise a
    group that reaches an exact fixed point (same ids and vectors as the iteration
    before) stops computing and its last iteration is repeated, which gives the same
    result as running on.

    ``on_iteration(iteration, {group: {cluster_id: (centroid, members)}})`` is called
    after each completed iteration, for example to write it out.  ``held`` tells that the
    caller has persisted the points.

    Without ``errors`` no squared errors are measured and ``costs`` stays empty.  Many sets of
    centroids are then compared with the shared points several times faster.
    """
    if until_stable and not errors:
        raise ValueError("until_stable needs errors")
    spark = points.sparkSession
    group_type = points.schema[group].dataType
    if isinstance(seeds, DataFrame):
        current: dict = {}
        for r in seeds.select(group, "cluster_id", "centroid").collect():
            current.setdefault(r[0], {})[int(r[1])] = [float(x) for x in r[2]]
    else:
        current = {g: dict(c) for g, c in seeds.items()}
    want = iterations if isinstance(iterations, dict) else {g: iterations for g in current}
    first = start_iteration if isinstance(start_iteration, dict) else {g: start_iteration for g in current}
    result = KMeansRun(group_type)
    result.final = {g: dict(c) for g, c in current.items()}
    active = {g for g in current if want.get(g, 0) > 0 and current[g]}
    for g in current:
        result.iterations[g] = 0
    previous: dict | None = None
    frozen: dict = {}  # group -> (centroids with members, sse) at its fixed point
    cached = points.select(group, "features")
    if not held:
        cached = cached.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        round_no = 0
        while active:
            computing = sorted(g for g in active if g not in frozen)
            updates: dict = {}
            changed: dict = {}
            sse: dict = {}
            if computing:
                dims = max(len(v) for g in computing for v in current[g].values())
                cur = {g: current[g] for g in computing}
                prev = {g: previous[g] for g in computing if g in previous} if until_stable and previous else None
                for r in iteration_stats(cached, group, cur, prev, dims, data, errors):
                    g, cid, n = r["model"], int(r["cluster_id"]), int(r["n"])
                    d = len(current[g][cid])
                    vec = [r["sums"][i] / n for i in range(d)]
                    updates.setdefault(g, {})[cid] = (vec, n)
                    sse[g] = sse.get(g, 0.0) + (r["sse"] or 0.0)
                    changed[g] = changed.get(g, 0) + int(r["moved"])
            completed: dict = {}
            for g in sorted(active):
                it = first.get(g, 0) + round_no
                if g in frozen:
                    new, cost = frozen[g]
                else:
                    new, cost = updates.get(g, {}), sse.get(g, 0.0)
                completed[g] = new
                for cid, (vec, n) in sorted(new.items()):
                    result.history.append((g, it, cid, vec, n))
                if errors:
                    result.costs.append((g, it, float(cost), len(new)))
                result.iterations[g] = round_no + 1
                if stop_at_fixed_point and not until_stable and g not in frozen:
                    same = set(new) == set(current[g]) and all(new[c][0] == current[g][c] for c in new)
                    if same:
                        frozen[g] = (new, cost)
            if on_iteration is not None:
                on_iteration(round_no, completed)
            previous = {g: dict(current[g]) for g in current}
            for g in active:
                current[g] = {c: v for c, (v, _) in completed[g].items()}
                result.final[g] = dict(current[g])
            done = set()
            for g in active:
                if result.iterations[g] >= want[g] or not current[g]:
                    done.add(g)
                elif until_stable and round_no >= 1 and changed.get(g, 0) == 0:
                    done.add(g)
            active -= done
            round_no += 1
    finally:
        if not held:
            cached.unpersist()
    if errors and not until_stable:
        # A group without points has no clusters left, but every iteration is reported.
        for g, done_rounds in result.iterations.items():
            for it in range(done_rounds, want.get(g, 0)):
                result.costs.append((g, first.get(g, 0) + it, 0.0, 0))
    return result


# ----------------------------------------------------------------------------- vectorized step


def nearest_ids(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centroid for each row of ``points`` and its distance.

    Squared differences are added coordinate by coordinate, in the same order as the
    column expression, so distances are bit-identical to :func:`nearest_centroid`;
    ``argmin`` keeps the first minimum, i.e. the lowest id when ids are sorted.
    """
    if points.shape[1] != centroids.shape[1]:
        raise ValueError(f"points have {points.shape[1]} dimensions, centroids {centroids.shape[1]}")
    acc = np.zeros((points.shape[0], centroids.shape[0]))
    for i in range(centroids.shape[1]):
        diff = points[:, i : i + 1] - centroids[None, :, i]
        acc += diff * diff
    dist = np.sqrt(acc)
    idx = np.argmin(dist, axis=1)
    return idx, dist[np.arange(points.shape[0]), idx]


# Points and centroids compared at once, so that their distances stay in a core's cache.
_POINTS_AT_ONCE = 512
_CENTROIDS_AT_ONCE = 128


def members_and_sums(points: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and coordinate sums of the points nearest to each centroid of many sets.

    ``sets`` has the axes set, centroid and coordinate.  Squared distances come from matrix
    products.  Where rounding could decide between centroids, :func:`nearest_ids` does, so every
    point goes where that function puts it.
    """
    _, k, dims = sets.shape
    if points.shape[1] != dims:
        raise ValueError(f"points have {points.shape[1]} dimensions, centroids {dims}")
    counts, sums = np.zeros(sets.shape[:2]), np.zeros(sets.shape)
    step = max(_CENTROIDS_AT_ONCE // k, 1)
    with np.errstate(over="ignore", invalid="ignore"):
        lengths = (sets * sets).sum(axis=2)
        for begin in range(0, len(points), _POINTS_AT_ONCE):
            some = points[begin : begin + _POINTS_AT_ONCE]
            farthest = np.sqrt((some * some).sum(axis=1).max())
            for first in range(0, len(sets), step):
                part, length = sets[first : first + step], lengths[first : first + step]
                apart = ((part.reshape(-1, dims) * -2) @ some.T).reshape(len(part), k, -1) + length[:, :, None]
                # More than all rounding errors of both ways to compute a distance.
                margin = np.finfo(float).eps * (8 * dims + 32) * (farthest + np.sqrt(length.max())) ** 2
                near = apart <= (apart.min(axis=1) + margin)[:, None, :]
                unclear = near.sum(axis=1) != 1
                for place in np.flatnonzero(unclear.any(axis=1)):
                    rows = np.flatnonzero(unclear[place])
                    near[place][:, rows] = False
                    near[place][nearest_ids(some[rows], part[place])[0], rows] = True
                counts[first : first + step] += near.sum(axis=2)
                sums[first : first + step] += (near.reshape(-1, len(some)).astype(float) @ some).reshape(part.shape)
    return counts, sums


def grouped_points(batch: pa.RecordBatch, group: str):
    """Yields each group of a batch with its points as the rows of one array."""
    names = batch.column(group).dictionary_encode(null_encoding="encode")
    features = batch.column("features")
    for place, name in enumerate(names.dictionary.to_pylist()):
        own = features if len(names.dictionary) == 1 else features.filter(pc.equal(names.indices, place))
        sizes = pc.min_max(pc.list_value_length(own))
        if sizes["min"] != sizes["max"]:
            raise ValueError(f"points of {name} have {sizes['min']} to {sizes['max']} dimensions")
        yield name, own.flatten().to_numpy(zero_copy_only=False).reshape(len(own), -1)


def nearest_of(points: DataFrame, centroids: dict, group: str = "dataset") -> DataFrame:
    """:func:`assign_clusters` for ``centroids`` on the driver, ``{group: {cluster_id: vector}}``.

    Assignment runs in vectorized numpy, which is faster when there are many centroids.
    """
    tables = {g: (np.array(sorted(c), np.int32), np.array([c[i] for i in sorted(c)], np.float64)) for g, c in centroids.items()}

    def run(batches):
        for batch in batches:
            places = batch.column(group).dictionary_encode(null_encoding="encode").indices.to_numpy(zero_copy_only=False)
            ids, distances = np.empty(len(places), np.int32), np.empty(len(places))
            for place, (name, pts) in enumerate(grouped_points(batch, group)):
                numbers, vectors = tables[name]
                rows = np.flatnonzero(places == place)
                for begin in range(0, len(rows), _POINTS_AT_ONCE):
                    some = slice(begin, begin + _POINTS_AT_ONCE)
                    nearest, distances[rows[some]] = nearest_ids(pts[some], vectors)
                    ids[rows[some]] = numbers[nearest]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids), pa.array(distances)], [*batch.schema.names, "cluster_id", "distance"])

    added = [T.StructField("cluster_id", T.IntegerType()), T.StructField("distance", T.DoubleType())]
    return points.mapInArrow(run, T.StructType([*points.schema.fields, *added]))


def _partial_stats(group: str, current: dict, previous: dict | None, dims: int, data: dict | None = None):
    """A ``mapInArrow`` function: per task, partial counts, sums and errors per cluster.

    Each task emits at most k rows per set of centroids, so the shuffle that merges them is
    tiny.  ``model`` is the place of the set in ``current``.
    """
    users: dict = {}
    for g in current:
        users.setdefault(data[g] if data else g, []).append(g)
    places = {g: place for place, g in enumerate(current)}
    tables = {
        g: (np.array(sorted(c), dtype=np.int64), np.array([c[k] for k in sorted(c)], dtype=np.float64))
        for g, c in current.items()
    }
    prev_tables = None
    if previous is not None:
        prev_tables = {
            g: (np.array(sorted(c), dtype=np.int64), np.array([c[k] for k in sorted(c)], dtype=np.float64))
            for g, c in previous.items()
            if c
        }

    def run(batches):
        # set -> counts, errors and moved points per centroid, and coordinate sums
        totals: dict = {}
        for batch in batches:
            for name, pts in grouped_points(batch, group):
                for g in users.get(name, ()):
                    ids, cents = tables[g]
                    k = len(ids)
                    if g not in totals:
                        totals[g] = (np.zeros(k, np.int64), np.zeros(k), np.zeros(k, np.int64), np.zeros((k, dims)))
                    n, sse, moved, sums = totals[g]
                    idx, dist = nearest_ids(pts, cents)
                    n += np.bincount(idx, minlength=k)
                    sse += np.bincount(idx, weights=dist * dist, minlength=k)
                    for i in range(pts.shape[1]):
                        sums[:, i] += np.bincount(idx, weights=pts[:, i], minlength=k)
                    if prev_tables is not None and g in prev_tables:
                        pids, pcents = prev_tables[g]
                        pidx, _ = nearest_ids(pts, pcents)
                        moved += np.bincount(idx, weights=(pids[pidx] != ids[idx]), minlength=k).astype(np.int64)
        for g, (n, sse, moved, sums) in totals.items():
            keep = n > 0
            yield pa.RecordBatch.from_pydict(
                {
                    "model": np.full(keep.sum(), places[g], np.int32),
                    "cluster_id": tables[g][0][keep].astype(np.int32),
                    "n": n[keep],
                    "sse": sse[keep],
                    "moved": moved[keep],
                    "sums": pa.array(list(sums[keep]), pa.list_(pa.float64())),
                }
            )

    return run


def _partial_sums(group: str, current: dict, data: dict | None = None):
    """Like :func:`_partial_stats`, without errors and moved points, for many sets of centroids."""
    # Sets of one group of points with equally many centroids and coordinates lie in one array.
    alike: dict = {}
    for place, (g, c) in enumerate(current.items()):
        ids = sorted(c)
        alike.setdefault(data[g] if data else g, {}).setdefault((len(ids), len(c[ids[0]])), []).append((place, ids, [c[i] for i in ids]))
    stacks = {
        name: [tuple(np.array(x, dtype=t) for x, t in zip(zip(*sets), (np.int32, np.int32, np.float64))) for sets in by_shape.values()]
        for name, by_shape in alike.items()
    }

    def run(batches):
        totals: dict = {}
        for batch in batches:
            for name, pts in grouped_points(batch, group):
                for number, (_, _, sets) in enumerate(stacks.get(name, ())):
                    found = members_and_sums(pts, sets)
                    before = totals.get((name, number))
                    totals[name, number] = found if before is None else tuple(a + b for a, b in zip(before, found))
        for (name, number), (counts, sums) in totals.items():
            places, ids, _ = stacks[name][number]
            keep = counts > 0
            own = sums[keep]
            yield pa.RecordBatch.from_pydict(
                {
                    "model": np.repeat(places[:, None], ids.shape[1], axis=1)[keep],
                    "cluster_id": ids[keep],
                    "n": counts[keep].astype(np.int64),
                    "sse": np.zeros(len(own)),
                    "moved": np.zeros(len(own), np.int64),
                    "sums": pa.ListArray.from_arrays(np.arange(len(own) + 1, dtype=np.int32) * own.shape[1], own.ravel()),
                }
            )

    return run


def iteration_stats(
    points: DataFrame, group: str, current: dict, previous: dict | None, dims: int, data: dict | None = None, errors: bool = True
) -> list[dict]:
    """Counts, coordinate sums, squared error and moved points per set of centroids and cluster.

    Assignment runs in vectorized numpy inside each task over Arrow batches and each task
    emits at most one row per centroid; a Spark aggregation merges them.  Returns one dict
    per non-empty cluster: ``model`` (the set's key in ``current``), ``cluster_id, n, sse,
    moved, sums``.  Without ``errors``, ``sse`` and ``moved`` are 0.
    """
    schema = "model int, cluster_id int, n long, sse double, moved long, sums array<double>"
    task = _partial_stats(group, current, previous, dims, data) if errors else _partial_sums(group, current, data)
    partial = points.mapInArrow(task, schema)
    # One sum over numbered values keeps the plan small, however many coordinates there are.
    counts = F.array(*(F.col(c).cast("double") for c in ("n", "sse", "moved")))
    values = partial.select("model", "cluster_id", F.posexplode(F.concat(counts, "sums")).alias("place", "value"))
    names = list(current)
    found: dict = {}
    for model, cluster_id, place, total in values.groupBy("model", "cluster_id", "place").agg(F.sum("value")).collect():
        found.setdefault((model, cluster_id), [0.0] * (3 + dims))[place] = total
    return [
        {"model": names[model], "cluster_id": cluster_id, "n": int(n), "sse": sse, "moved": int(moved), "sums": sums}
        for (model, cluster_id), (n, sse, moved, *sums) in sorted(found.items())
    ]


def history_frame(spark, run: KMeansRun, group: str = "dataset") -> DataFrame:
    schema = T.StructType(
        [
            T.StructField(group, run.group_type),
            T.StructField("iteration", T.IntegerType()),
            T.StructField("cluster_id", T.IntegerType()),
            T.StructField("centroid", T.ArrayType(T.DoubleType())),
            T.StructField("members", T.LongType()),
        ]
    )
    return spark.createDataFrame(run.history, schema)


def final_frame(spark, run: KMeansRun, group: str = "dataset") -> DataFrame:
    schema = T.StructType(
        [
            T.StructField(group, run.group_type),
            T.StructField("cluster_id", T.IntegerType()),
            T.StructField("centroid", T.ArrayType(T.DoubleType())),
        ]
    )
    rows = [(g, cid, vec) for g, cents in sorted(run.final.items()) for cid, vec in sorted(cents.items())]
    return spark.createDataFrame(rows, schema)


def cost_frame(spark, run: KMeansRun, group: str = "dataset") -> DataFrame:
    schema = T.StructType(
        [
            T.StructField(group, run.group_type),
            T.StructField("iteration", T.IntegerType()),
            T.StructField("sse", T.DoubleType()),
            T.StructField("clusters", T.IntegerType()),
        ]
    )
    return spark.createDataFrame(run.costs, schema)


def kmeans(points: DataFrame, seeds: DataFrame, iterations: int, group: str = "dataset") -> DataFrame:
    """Final centroids ``(group, cluster_id, centroid)`` after ``iterations`` Lloyd iterations.

    With 0 iterations the seeds are returned unchanged.
    """
    return final_frame(points.sparkSession, run_kmeans(points, seeds, iterations, group), group)


def kmeans_history(points: DataFrame, seeds: DataFrame, iterations: int, group: str = "dataset") -> DataFrame:
    """Every iteration's centroids ``(group, iteration, cluster_id, centroid, members)``.

    With 0 iterations the history is empty.
    """
    return history_frame(points.sparkSession, run_kmeans(points, seeds, iterations, group), group)
