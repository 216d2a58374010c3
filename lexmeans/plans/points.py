"""Jobs over ``point_lines`` and ``seed_lines``: parsing, assignment and seeded k-means.

Seeds are each data set's non-blank seed lines numbered 1..k by file name, then line
number; they fix the data set's dimension.  Points are the point lines that parse as
finite numbers with that dimension; every line is its own point, repeats included.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexmeans.functions.vectors import (
    VECTOR_STATUS_BAD,
    VECTOR_STATUS_BLANK,
    VECTOR_STATUS_OK,
    VECTOR_STATUS_WRONG_DIMENSION,
    coordinate_sums,
    parse_vector_column,
)
from lexmeans.operators import clustering as K
from lexmeans.operators.model_choice import score_cluster_counts
from lexmeans.operators.seeding import sample_seeds
from lexmeans.session import new_output_dir, read_table
from lexmeans.sources import vectors as V

GROUP = "dataset"


def _seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.read_seeds(V.seed_lines(spark, tables_dir))


def _seed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seeds, read once and held as a small local table (k rows per data set).

    Jobs that join points to seeds use this, so the broadcast side is built from rows
    already counted instead of re-parsing the seed lines inside every plan.
    """
    rows = _seeds(spark, tables_dir).collect()
    return spark.createDataFrame(rows, f"{GROUP} string, cluster_id int, centroid array<double>")


def _dims(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.seed_dimensions(V.seed_lines(spark, tables_dir))


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid points ``(point_line_id, dataset, features)``."""
    raw = V.point_lines(spark, tables_dir).select("point_line_id", GROUP, "value")
    return V.valid_points(raw, _dims(spark, tables_dir)).select("point_line_id", GROUP, "features")


# ----------------------------------------------------------------------------- parsing


def read_points(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse point lines into vectors: ``point_line_id, dataset, features``.

    Writes two parquet tables under ``out_dir``: ``points`` (the parsed points) and
    ``rejected`` (malformed and wrong-dimension lines with id, text and reason).
    Reads the input once for each, so that nothing has to be held.  Returns the points table
    as written.
    """
    out = out_dir or new_output_dir(spark, "points")
    raw = V.point_lines(spark, tables_dir).select("point_line_id", GROUP, "value")
    parsed = V.parse_points(raw, _dims(spark, tables_dir))
    parsed.where(F.col("status") == VECTOR_STATUS_OK).select("point_line_id", GROUP, "features").write.parquet(f"{out}/points")
    parsed.where(F.col("status").isin(VECTOR_STATUS_BAD, VECTOR_STATUS_WRONG_DIMENSION)).select(
        "point_line_id", GROUP, "value", F.col("status").alias("reason")
    ).write.parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/points")


def point_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-blank point lines that cannot be used: ``point_line_id, dataset, value, reason``."""
    raw = V.point_lines(spark, tables_dir).select("point_line_id", GROUP, "value")
    return V.rejected_points(raw, _dims(spark, tables_dir))


def read_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Initial centroids: ``dataset, cluster_id, centroid``."""
    return _seeds(spark, tables_dir)


def point_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per data set: ``dataset, lines, blank, malformed, points, distinct_points, dims, mean``."""
    dims = _dims(spark, tables_dir)
    width = dims.select(F.max("dims")).first()[0] or 0
    raw = V.point_lines(spark, tables_dir).select("point_line_id", GROUP, "value")
    parsed = V.parse_points(raw, dims)
    good = F.col("status") == VECTOR_STATUS_OK
    agg = parsed.groupBy(GROUP).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("status") == VECTOR_STATUS_BLANK, 1)).alias("blank"),
        F.count(F.when(F.col("status").isin(VECTOR_STATUS_BAD, VECTOR_STATUS_WRONG_DIMENSION), 1)).alias("malformed"),
        F.count(F.when(good, 1)).alias("points"),
        F.count_distinct(F.col("features")).alias("distinct_points"),
        F.first("dims", ignorenulls=True).alias("dims"),
        *[s.alias(f"_s{i}") for i, s in enumerate(coordinate_sums("features", width))],
    )
    mean = F.when(
        F.col("points") > 0,
        F.slice(
            F.transform(F.array(*[F.col(f"_s{i}") for i in range(width)]), lambda s: s / F.col("points")),
            F.lit(1),
            F.coalesce(F.col("dims"), F.lit(0)),
        ),
    )
    return agg.select(
        GROUP, "lines", "blank", "malformed", "points", "distinct_points",
        F.col("dims").cast("int").alias("dims"), mean.alias("mean"),
    )


# ----------------------------------------------------------------------------- assignment


def centroid_distances(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance of every point to every seed of its data set: ``point_line_id, dataset, cluster_id, distance``."""
    return K.centroid_distances(_points(spark, tables_dir), _seed_table(spark, tables_dir), GROUP).select(
        "point_line_id", GROUP, "cluster_id", "distance"
    )


def assign_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest seed of every point: ``point_line_id, dataset, cluster_id, distance``."""
    return K.assign_clusters(_points(spark, tables_dir), _seed_table(spark, tables_dir), GROUP).select(
        "point_line_id", GROUP, "cluster_id", "distance"
    )


def nearest_centroid_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest and second-nearest seed distances: ``point_line_id, dataset, cluster_id, nearest, second, margin``."""
    two = K.nearest_two(_points(spark, tables_dir), _seed_table(spark, tables_dir), GROUP)
    return two.select(
        "point_line_id", GROUP, "cluster_id", "nearest", "second",
        (F.col("second") - F.col("nearest")).alias("margin"),
    )


def farthest_points(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Per seed cluster, the ``n`` assigned points farthest from the seed.

    The ``row_number`` filter lets Spark keep ``n`` rows per cluster in each task
    before the shuffle, so a large cluster costs n rows per task.
    """
    assigned = K.assign_clusters(_points(spark, tables_dir), _seed_table(spark, tables_dir), GROUP)
    w = Window.partitionBy(GROUP, "cluster_id").orderBy(F.desc("distance"), F.asc("point_line_id"))
    ranked = assigned.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select(GROUP, "cluster_id", F.col("rank").cast("int"), "point_line_id", "distance")


def cluster_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Element-wise sum and count per seed cluster: ``dataset, cluster_id, total, n``."""
    seeds = _seed_table(spark, tables_dir)
    assigned = K.assign_clusters(_points(spark, tables_dir), seeds, GROUP)
    return K.cluster_sums(assigned, GROUP, K.max_dimension(seeds, "centroid"))


def kmeans_step(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One update from the seeds: ``dataset, cluster_id, centroid, members``."""
    seeds = _seed_table(spark, tables_dir)
    assigned = K.assign_clusters(_points(spark, tables_dir), seeds, GROUP)
    return K.update_centroids(assigned, GROUP, K.max_dimension(seeds, "centroid"))


def write_centroids(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one step's centroids per data set under ``<out>/<dataset>/i0``.

    Returns ``dataset, cluster_id, centroid, line`` as read back from the files.
    """
    out = out_dir or new_output_dir(spark, "centroids")
    step = kmeans_step(spark, tables_dir).persist()
    try:
        datasets = [r[0] for r in step.select(GROUP).distinct().collect()]
        written = [V.write_centroids(step.where(F.col(GROUP) == ds), f"{out}/{ds}", 0) for ds in sorted(datasets)]
    finally:
        step.unpersist()
    return _read_back(spark, written)


def _read_back(spark: SparkSession, folders: list[str]) -> DataFrame:
    """The centroid lines of ``<dataset>/i<n>`` folders."""
    if not folders:
        return spark.createDataFrame([], f"{GROUP} string, cluster_id int, centroid array<double>, line string")
    lines = spark.read.text(folders).select("value", F.col("_metadata.file_path").alias("path"))
    cluster_id, centroid = V.parse_centroid_line(F.col("value"))
    m = F.regexp_extract("path", r"/([^/]+)/i([0-9]+)/part-[^/]*\z", 1)
    return lines.select(
        # Paths are encoded like links, but a plus sign stands for itself.
        F.url_decode(F.regexp_replace(m, r"\+", "%2B")).alias(GROUP),
        cluster_id.alias("cluster_id"),
        centroid.alias("centroid"),
        F.col("value").alias("line"),
    )


# ----------------------------------------------------------------------------- k-means


def check_clustering_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each data set has usable seeds and matching points.

    Returns ``dataset, seeds, bad_seeds, dims, points, other_points, verdict`` for every data set
    of the point lines, the seed lines and the register of runs.  The k-means jobs below refuse
    to start unless every verdict on their input is ``ok``.
    """
    seeds = V.seed_summary(V.seed_lines(spark, tables_dir))
    lines = V.parse_points(V.point_lines(spark, tables_dir).select(GROUP, "value"), seeds.select(GROUP, "dims"))
    return V.clustering_inputs(lines, seeds, read_table(spark, tables_dir, "kmeans_runs"))


@contextmanager
def _checked_points(spark: SparkSession, tables_dir: str) -> Iterator[DataFrame]:
    """The usable points ``(dataset, features)``, held in memory and on disk while they are needed.

    Each line is parsed once, for the check of the inputs and for all iterations.
    """
    seeds = V.seed_summary(V.seed_lines(spark, tables_dir))
    lines = V.parse_points(V.point_lines(spark, tables_dir).select(GROUP, "value"), seeds.select(GROUP, "dims"))
    lines = lines.select(GROUP, "status", "features").persist()
    try:
        V.require_clustering_inputs(V.clustering_inputs(lines, seeds, seeds))
        yield lines.where(F.col("status") == VECTOR_STATUS_OK).select(GROUP, "features")
    finally:
        lines.unpersist()


def _run(spark: SparkSession, tables_dir: str, iterations: int, **kw) -> K.KMeansRun:
    with _checked_points(spark, tables_dir) as points:
        return K.run_kmeans(points, _seeds(spark, tables_dir), iterations, GROUP, held=True, **kw)


def kmeans_choose_k(spark: SparkSession, tables_dir: str, iterations: int = 10) -> DataFrame:
    """K-means with the first 1, 2, ... seeds of each data set, scored to find the best number.

    Returns ``dataset, k, clusters, sse, silhouette, best``; see :func:`score_cluster_counts`.
    """
    with _checked_points(spark, tables_dir) as points:
        return score_cluster_counts(points, _seeds(spark, tables_dir), iterations, GROUP)


def kmeans_final(spark: SparkSession, tables_dir: str, iterations: int = 20) -> DataFrame:
    """Final centroids after ``iterations`` iterations: ``dataset, cluster_id, centroid``."""
    return K.final_frame(spark, _run(spark, tables_dir, iterations), GROUP)


def kmeans_history(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, iterations: int = 10
) -> DataFrame:
    """Every iteration's centroids: ``dataset, iteration, cluster_id, centroid, members``.

    Rejected point lines are written to ``<out>/rejected``; iteration n of a data set is
    written as ``cluster_id<TAB>x,y,...,`` lines under ``<out>/<dataset>/i<n>`` as soon
    as it completes.  Any existing target folder fails the job.
    """
    out = out_dir or new_output_dir(spark, "kmeans")
    raw = V.point_lines(spark, tables_dir).select("point_line_id", GROUP, "value")
    V.rejected_points(raw, _dims(spark, tables_dir)).write.mode("errorifexists").parquet(f"{out}/rejected")

    # Each iteration is written while the next one is computed; all writes are awaited
    # (and their errors raised) before the job returns.
    with ThreadPoolExecutor(max_workers=4) as pool:
        pending = []

        def save(iteration: int, centroids: dict) -> None:
            pending.append(pool.submit(_write_iteration, spark, out, iteration, centroids))

        run = _run(spark, tables_dir, iterations, on_iteration=save)
        for f in pending:
            f.result()
    return K.history_frame(spark, run, GROUP)


def _write_iteration(spark: SparkSession, out: str, iteration: int, centroids: dict, path_of=None, mode: str = "errorifexists") -> None:
    """Write one iteration's centroids (already on the driver: k per group) as text lines."""
    for group_value, cents in sorted(centroids.items()):
        lines = [(V.centroid_text(cid, vec),) for cid, (vec, _) in sorted(cents.items())]
        target = path_of(group_value) if path_of else f"{out}/{group_value}"
        if mode == "append":
            V.add_lines(spark, lines, f"{target}/i{iteration}")
        else:
            V.write_lines(spark, lines, f"{target}/i{iteration}", mode)


def kmeans_cost_history(spark: SparkSession, tables_dir: str, iterations: int = 10) -> DataFrame:
    """Per data set and iteration: ``dataset, iteration, sse, clusters``."""
    return K.cost_frame(spark, _run(spark, tables_dir, iterations), GROUP)


def kmeans_until_stable(spark: SparkSession, tables_dir: str, max_iterations: int = 100) -> DataFrame:
    """Iterate until no point changes cluster: ``dataset, iterations, cluster_id, centroid``."""
    run = _run(spark, tables_dir, max_iterations, until_stable=True)
    final = K.final_frame(spark, run, GROUP)
    counts = spark.createDataFrame(
        [(g, n) for g, n in sorted(run.iterations.items())], f"{GROUP} string, iterations int"
    )
    return final.join(counts, GROUP).select(GROUP, "iterations", "cluster_id", "centroid")


def cluster_profile(spark: SparkSession, tables_dir: str, iterations: int = 10) -> DataFrame:
    """Size and spread of each final cluster: ``dataset, cluster_id, members, mean_distance, max_distance``."""
    final = K.final_frame(spark, _run(spark, tables_dir, iterations), GROUP)
    assigned = K.assign_clusters(_points(spark, tables_dir), final, GROUP)
    return assigned.groupBy(GROUP, "cluster_id").agg(
        F.count(F.lit(1)).alias("members"),
        F.avg("distance").alias("mean_distance"),
        F.max("distance").alias("max_distance"),
    )


def _points_without_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Well-formed points whose dimension is the most common one in their data set."""
    raw = V.point_lines(spark, tables_dir).select("point_line_id", GROUP, "value")
    parsed = parse_vector_column(raw, "value", ["point_line_id", GROUP]).where(
        F.col("status") == VECTOR_STATUS_OK
    )
    lengths = parsed.groupBy(GROUP, F.size("features").alias("dims")).count()
    mode = Window.partitionBy(GROUP).orderBy(F.desc("count"), F.asc("dims"))
    dims = lengths.withColumn("r", F.row_number().over(mode)).where("r = 1").select(GROUP, "dims")
    return parsed.join(F.broadcast(dims), GROUP).where(F.size("features") == F.col("dims")).select(
        "point_line_id", GROUP, "features"
    )


def _final_members(points: DataFrame, starts: DataFrame, iterations: int) -> DataFrame:
    """``dataset, cluster_id, centroid, members`` of the last iteration."""
    history = K.history_frame(points.sparkSession, K.run_kmeans(points, starts, iterations, GROUP), GROUP)
    last = Window.partitionBy(GROUP)
    return (
        history.withColumn("last", F.max("iteration").over(last))
        .where(F.col("iteration") == F.col("last"))
        .select(GROUP, "cluster_id", "centroid", "members")
    )


def kmeans_random_seeds(
    spark: SparkSession, tables_dir: str, k: int = 8, iterations: int = 10, seed: int = 42
) -> DataFrame:
    """K-means without seed files: ``dataset, cluster_id, centroid, members``.

    A data set's dimension is the most common length of its well-formed lines.  The
    starting centroids are ``k`` distinct points chosen pseudo-randomly but
    reproducibly: the points with the smallest ``xxhash64(features, seed)``.  The
    ``row_number`` filter keeps at most ``k`` candidates per task before the shuffle.
    """
    points = _points_without_seeds(spark, tables_dir)
    order = Window.partitionBy(GROUP).orderBy(F.xxhash64("features", F.lit(seed)), "features")
    starts = (
        points.select(GROUP, "features")
        .distinct()
        .withColumn("cluster_id", F.row_number().over(order).cast("int"))
        .where(F.col("cluster_id") <= k)
        .select(GROUP, "cluster_id", F.col("features").alias("centroid"))
    )
    return _final_members(points, starts, iterations)


def kmeans_sampled_seeds(
    spark: SparkSession, tables_dir: str, k: int = 8, iterations: int = 10, seed: int = 42
) -> DataFrame:
    """K-means without seed files, from starting points that lie apart: ``dataset, cluster_id, centroid, members``.

    Like :func:`kmeans_random_seeds`, but starting points are sampled by squared distance, which
    leaves fewer clusters without a start of their own.
    """
    points = _points_without_seeds(spark, tables_dir)
    return _final_members(points, sample_seeds(points, k, GROUP, seed=seed), iterations)


# ----------------------------------------------------------------------------- reference SQL
#
# DuckDB statements over the stored tables that state what the jobs above return.
# Squared differences are added left to right, as the jobs do, so distances agree exactly.


def _parsed_lines_sql(table: str, keep: str) -> str:
    """CTE ``<table>_parsed``: ``keep, value, blank, vals, ok`` for every line of ``table``."""
    return (
        f"{table}_s AS (SELECT {keep}, value, "
        f"CASE WHEN suffix(value, chr(13)) THEN value[1:length(value) - 1] ELSE value END AS v FROM {table}), "
        f"{table}_f AS (SELECT *, regexp_full_match(v, ' *') AS blank, "
        "list_filter(list_transform(CASE WHEN contains(v, ',') THEN string_split(v, ',') "
        "ELSE regexp_split_to_array(v, ' +') END, lambda x: trim(x, ' ')), lambda x: x <> '') AS fields "
        f"FROM {table}_s), "
        f"{table}_parsed AS (SELECT *, list_transform(fields, lambda x: CASE WHEN "
        "regexp_full_match(x, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') "
        "THEN TRY_CAST(regexp_replace(x, '[dDfF]$', '') AS DOUBLE) END) AS vals, "
        f"len(list_filter(list_transform(fields, lambda x: CASE WHEN "
        "regexp_full_match(x, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') "
        "THEN TRY_CAST(regexp_replace(x, '[dDfF]$', '') AS DOUBLE) END), "
        "lambda y: y IS NULL OR NOT isfinite(y))) = 0 AS ok "
        f"FROM {table}_f)"
    )


_SEEDS_CTE = (
    _parsed_lines_sql("seed_lines", "dataset, file_name, line_no")
    + ", seeds AS (SELECT dataset, CAST(row_number() OVER (PARTITION BY dataset ORDER BY file_name, line_no) AS INTEGER) "
    "AS cluster_id, vals AS centroid, len(fields) AS n FROM seed_lines_parsed WHERE NOT blank), "
    "dims AS (SELECT dataset, n AS dims FROM seeds WHERE cluster_id = 1)"
)

_POINTS_CTE = (
    _SEEDS_CTE
    + ", "
    + _parsed_lines_sql("point_lines", "point_line_id, dataset")
    + ", points AS (SELECT p.point_line_id, p.dataset, p.vals AS features FROM point_lines_parsed p "
    "JOIN dims d ON p.dataset = d.dataset WHERE NOT p.blank AND p.ok AND len(p.vals) = d.dims)"
)

_DISTANCES_CTE = (
    _POINTS_CTE
    + ", pairs AS (SELECT p.point_line_id, p.dataset, p.features, s.cluster_id, "
    "sqrt(list_reduce(list_transform(list_zip(p.features, s.centroid), lambda z: (z[1] - z[2]) * (z[1] - z[2])), "
    "lambda a, b: a + b)) AS distance FROM points p JOIN seeds s ON p.dataset = s.dataset), "
    "nearest AS (SELECT * FROM pairs QUALIFY row_number() OVER "
    "(PARTITION BY point_line_id ORDER BY distance, cluster_id) = 1)"
)

SEEDS_SQL = "WITH " + _SEEDS_CTE + " SELECT dataset, cluster_id, centroid FROM seeds"

POINTS_SQL = "WITH " + _POINTS_CTE + " SELECT point_line_id, dataset, features FROM points"

REJECTED_POINTS_SQL = (
    "WITH " + _SEEDS_CTE + ", " + _parsed_lines_sql("point_lines", "point_line_id, dataset")
    + " SELECT p.point_line_id, p.dataset, p.value, "
    "CASE WHEN NOT p.ok THEN 'bad_number' ELSE 'wrong_dimension' END AS reason "
    "FROM point_lines_parsed p LEFT JOIN dims d ON p.dataset = d.dataset "
    "WHERE NOT p.blank AND (NOT p.ok OR d.dims IS NULL OR len(p.vals) <> d.dims)"
)

CENTROID_DISTANCES_SQL = (
    "WITH " + _DISTANCES_CTE + " SELECT point_line_id, dataset, cluster_id, distance FROM pairs"
)

NEAREST_SEED_SQL = (
    "WITH " + _DISTANCES_CTE + " SELECT point_line_id, dataset, cluster_id, distance FROM nearest"
)

CLUSTER_SUMS_SQL = (
    "WITH " + _DISTANCES_CTE
    + ", coords AS (SELECT dataset, cluster_id, point_line_id, unnest(features) AS x, "
    "generate_subscripts(features, 1) AS i FROM nearest), "
    "sums AS (SELECT dataset, cluster_id, i, sum(x) AS s, count(*) AS n FROM coords GROUP BY ALL) "
    "SELECT dataset, cluster_id, list(s ORDER BY i) AS total, CAST(max(n) AS BIGINT) AS n "
    "FROM sums GROUP BY dataset, cluster_id"
)

ONE_STEP_SQL = (
    "WITH " + _DISTANCES_CTE
    + ", coords AS (SELECT dataset, cluster_id, point_line_id, unnest(features) AS x, "
    "generate_subscripts(features, 1) AS i FROM nearest), "
    "means AS (SELECT dataset, cluster_id, i, avg(x) AS m, count(*) AS n FROM coords GROUP BY ALL) "
    "SELECT dataset, cluster_id, list(m ORDER BY i) AS centroid, CAST(max(n) AS BIGINT) AS members "
    "FROM means GROUP BY dataset, cluster_id"
)

NEAREST_MARGIN_SQL = (
    "WITH " + _DISTANCES_CTE
    + ", ranked AS (SELECT *, row_number() OVER (PARTITION BY point_line_id ORDER BY distance, cluster_id) AS r "
    "FROM pairs) SELECT a.point_line_id, a.dataset, a.cluster_id, a.distance AS nearest, b.distance AS second, "
    "b.distance - a.distance AS margin FROM ranked a LEFT JOIN ranked b "
    "ON a.point_line_id = b.point_line_id AND b.r = 2 WHERE a.r = 1"
)

FARTHEST_POINTS_SQL = (
    "WITH " + _DISTANCES_CTE
    + " SELECT dataset, cluster_id, CAST(row_number() OVER (PARTITION BY dataset, cluster_id "
    "ORDER BY distance DESC, point_line_id) AS INTEGER) AS rank, point_line_id, distance FROM nearest "
    "QUALIFY rank <= 10"
)

POINT_SUMMARY_SQL = (
    "WITH " + _SEEDS_CTE + ", " + _parsed_lines_sql("point_lines", "point_line_id, dataset")
    + ", lines AS (SELECT p.*, d.dims, CASE WHEN p.blank THEN 'blank' WHEN p.ok AND len(p.vals) = d.dims THEN 'ok' "
    "ELSE 'bad' END AS status FROM point_lines_parsed p LEFT JOIN dims d ON p.dataset = d.dataset), "
    "coords AS (SELECT dataset, unnest(vals) AS x, generate_subscripts(vals, 1) AS i FROM lines WHERE status = 'ok'), "
    "means AS (SELECT dataset, list(m ORDER BY i) AS mean FROM (SELECT dataset, i, avg(x) AS m FROM coords GROUP BY ALL) "
    "GROUP BY dataset) "
    "SELECT l.dataset, CAST(count(*) AS BIGINT) AS lines, CAST(count(*) FILTER (WHERE status = 'blank') AS BIGINT) AS blank, "
    "CAST(count(*) FILTER (WHERE status = 'bad') AS BIGINT) AS malformed, "
    "CAST(count(*) FILTER (WHERE status = 'ok') AS BIGINT) AS points, "
    "CAST(count(DISTINCT CASE WHEN status = 'ok' THEN vals END) AS BIGINT) AS distinct_points, "
    "CAST(any_value(l.dims) AS INTEGER) AS dims, any_value(m.mean) AS mean "
    "FROM lines l LEFT JOIN means m ON l.dataset = m.dataset GROUP BY l.dataset"
)


CLUSTERING_INPUTS_SQL = (
    "WITH " + _parsed_lines_sql("seed_lines", "dataset") + ", " + _parsed_lines_sql("point_lines", "dataset") + """,
s AS (
  SELECT dataset, count(*) FILTER (WHERE ok) AS seeds, count(*) FILTER (WHERE NOT ok) AS bad_seeds,
         CASE WHEN min(len(vals)) FILTER (WHERE ok) = max(len(vals)) FILTER (WHERE ok) THEN min(len(vals)) FILTER (WHERE ok)::INT END AS dims
  FROM seed_lines_parsed WHERE NOT blank GROUP BY dataset
), p AS (
  SELECT dataset, count(*) FILTER (WHERE fits) AS points, count(*) FILTER (WHERE NOT fits) AS other_points
  FROM (SELECT l.dataset, coalesce(l.ok AND len(l.vals) = s.dims, false) AS fits
        FROM point_lines_parsed l LEFT JOIN s USING (dataset) WHERE NOT l.blank) GROUP BY dataset
), names AS (SELECT dataset FROM seed_lines UNION SELECT dataset FROM point_lines UNION SELECT dataset FROM kmeans_runs)
SELECT dataset, coalesce(seeds, 0) AS seeds, coalesce(bad_seeds, 0) AS bad_seeds, dims, coalesce(points, 0) AS points,
       coalesce(other_points, 0) AS other_points,
       CASE WHEN bad_seeds > 0 THEN 'bad_seeds' WHEN coalesce(seeds, 0) = 0 THEN 'no_seeds' WHEN dims IS NULL THEN 'unequal_seeds'
            WHEN coalesce(points, 0) = 0 THEN 'no_points' ELSE 'ok' END AS verdict
FROM names LEFT JOIN s USING (dataset) LEFT JOIN p USING (dataset)"""
)


def _kmeans_chain_sql(iterations: int) -> str:
    """CTEs ``m0 .. m{n-1}``: the centroids and member counts after each iteration."""
    parts = [_POINTS_CTE, "c0 AS (SELECT dataset, cluster_id, centroid FROM seeds)"]
    for t in range(iterations):
        parts.append(
            f"a{t} AS (SELECT p.dataset, p.point_line_id, p.features, c.cluster_id, "
            "sqrt(list_reduce(list_transform(list_zip(p.features, c.centroid), "
            "lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS d "
            f"FROM points p JOIN c{t} c ON p.dataset = c.dataset "
            "QUALIFY row_number() OVER (PARTITION BY p.point_line_id ORDER BY d, c.cluster_id) = 1)"
        )
        parts.append(
            f"x{t} AS (SELECT dataset, cluster_id, unnest(features) AS x, generate_subscripts(features, 1) AS i, "
            f"d FROM a{t})"
        )
        parts.append(
            f"m{t} AS (SELECT dataset, cluster_id, list(m ORDER BY i) AS centroid, CAST(max(n) AS BIGINT) AS members, "
            f"CAST({t} AS INTEGER) AS iteration FROM (SELECT dataset, cluster_id, i, avg(x) AS m, count(*) AS n "
            f"FROM x{t} GROUP BY ALL) GROUP BY dataset, cluster_id)"
        )
        parts.append(f"c{t + 1} AS (SELECT dataset, cluster_id, centroid FROM m{t})")
    return "WITH " + ", ".join(parts)


KMEANS_HISTORY_SQL = (
    _kmeans_chain_sql(10)
    + " "
    + " UNION ALL ".join(
        f"SELECT dataset, iteration, cluster_id, centroid, members FROM m{t}" for t in range(10)
    )
)

KMEANS_FINAL_SQL = _kmeans_chain_sql(20) + " SELECT dataset, cluster_id, centroid FROM m19"

KMEANS_COST_SQL = (
    _kmeans_chain_sql(10)
    + " "
    + " UNION ALL ".join(
        f"SELECT a.dataset, CAST({t} AS INTEGER) AS iteration, sum(a.d * a.d) AS sse, "
        f"CAST((SELECT count(*) FROM m{t} WHERE m{t}.dataset = a.dataset) AS INTEGER) AS clusters "
        f"FROM a{t} a GROUP BY a.dataset"
        for t in range(10)
    )
)

CLUSTER_PROFILE_SQL = (
    _kmeans_chain_sql(10)
    + ", fin AS (SELECT p.dataset, p.point_line_id, c.cluster_id, "
    "sqrt(list_reduce(list_transform(list_zip(p.features, c.centroid), "
    "lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS d "
    "FROM points p JOIN c10 c ON p.dataset = c.dataset "
    "QUALIFY row_number() OVER (PARTITION BY p.point_line_id ORDER BY d, c.cluster_id) = 1) "
    "SELECT dataset, cluster_id, CAST(count(*) AS BIGINT) AS members, avg(d) AS mean_distance, "
    "max(d) AS max_distance FROM fin GROUP BY dataset, cluster_id"
)


def _until_stable_sql(cap: int) -> str:
    chain = _kmeans_chain_sql(cap)
    moved = " UNION ALL ".join(
        f"SELECT a.dataset, {t} AS t, count(*) FILTER (WHERE a.cluster_id <> b.cluster_id) AS moved "
        f"FROM a{t} a JOIN a{t - 1} b ON a.point_line_id = b.point_line_id GROUP BY a.dataset"
        for t in range(1, cap)
    )
    finals = " UNION ALL ".join(f"SELECT {t} AS t, dataset, cluster_id, centroid FROM m{t}" for t in range(cap))
    return (
        chain
        + f", moves AS ({moved}), "
        + f"stop AS (SELECT d.dataset, coalesce(min(m.t) FILTER (WHERE m.moved = 0), {cap - 1}) AS t "
        "FROM dims d LEFT JOIN moves m ON d.dataset = m.dataset GROUP BY d.dataset), "
        + f"finals AS ({finals}) "
        "SELECT f.dataset, CAST(s.t + 1 AS INTEGER) AS iterations, f.cluster_id, f.centroid "
        "FROM finals f JOIN stop s ON f.dataset = s.dataset AND f.t = s.t"
    )


KMEANS_UNTIL_STABLE_SQL = _until_stable_sql(100)
