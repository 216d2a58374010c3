"""Point and seed lines: parsing into vectors, dimensions, and centroid text files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexmeans.functions.text import strip_trailing_cr
from lexmeans.functions.vectors import (
    VECTOR_STATUS_BAD,
    VECTOR_STATUS_BLANK,
    VECTOR_STATUS_OK,
    VECTOR_STATUS_WRONG_DIMENSION,
    is_blank_line,
    java_double_text,
    once,
    parse_vector_column,
    vector_fields,
    vector_text,
)
from lexmeans.session import read_table, spread


def point_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "point_lines"))


def seed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "seed_lines")


def seed_dimensions(seeds: DataFrame, group: str = "dataset") -> DataFrame:
    """``(group, dims)``: the number of values on each group's first non-blank seed line."""
    nonblank = seeds.where(~is_blank_line("value"))
    return nonblank.groupBy(group).agg(
        F.min_by(F.size(vector_fields("value")), F.struct("file_name", "line_no"))
        .cast("int")
        .alias("dims")
    )


def seed_summary(seeds: DataFrame, group: str = "dataset") -> DataFrame:
    """``(group, seeds, bad_seeds, dims)``: well-formed and malformed seed lines of each group.

    ``dims`` is null if the well-formed seeds differ in length or there are none.
    """
    parsed = parse_vector_column(seeds, "value", [group])
    sizes = F.min(F.size("features")), F.max(F.size("features"))
    return parsed.groupBy(group).agg(
        F.count_if(F.col("status") == VECTOR_STATUS_OK).alias("seeds"),
        F.count_if(F.col("status") == VECTOR_STATUS_BAD).alias("bad_seeds"),
        F.when(sizes[0] == sizes[1], sizes[0]).cast("int").alias("dims"),
    )


def clustering_inputs(points: DataFrame, seeds: DataFrame, groups: DataFrame, group: str = "dataset") -> DataFrame:
    """Whether each group can be clustered: ``group, seeds, bad_seeds, dims, points, other_points, verdict``.

    ``points`` are lines parsed by :func:`parse_points` with the dimensions of ``seeds``, a
    :func:`seed_summary`; ``groups`` lists further groups to report on.  The verdict is the first
    that applies of ``bad_seeds``, ``no_seeds``, ``unequal_seeds``, ``no_points`` and ``ok``.
    """
    status = F.col("status")
    used = points.groupBy(group).agg(
        F.count_if(status == VECTOR_STATUS_OK).alias("points"),
        F.count_if(~status.isin(VECTOR_STATUS_OK, VECTOR_STATUS_BLANK)).alias("other_points"),
    )
    names = groups.select(group).union(used.select(group)).union(seeds.select(group)).distinct()
    joined = names.join(seeds, group, "left").join(used, group, "left").fillna(0, ["seeds", "bad_seeds", "points", "other_points"])
    verdict = (
        F.when(F.col("bad_seeds") > 0, "bad_seeds")
        .when(F.col("seeds") == 0, "no_seeds")
        .when(F.col("dims").isNull(), "unequal_seeds")
        .when(F.col("points") == 0, "no_points")
        .otherwise("ok")
    )
    return joined.select(group, "seeds", "bad_seeds", "dims", "points", "other_points", verdict.alias("verdict"))


def require_clustering_inputs(report: DataFrame, group: str = "dataset") -> None:
    """Fails if a group of a :func:`clustering_inputs` report is not ``ok``, naming up to ten of them."""
    refused = report.where("verdict != 'ok'").orderBy(group).select(group, "verdict").head(10)
    if refused:
        raise ValueError("cannot cluster " + ", ".join(f"{name} ({verdict})" for name, verdict in refused))


def read_seeds(seeds: DataFrame, group: str = "dataset") -> DataFrame:
    """Initial centroids ``(group, cluster_id, centroid)``, numbered 1..k per group.

    Blank lines are skipped and take no number; the others are numbered in order of
    file name (UTF-8 byte order), then line number.  A malformed seed line, or seeds of
    unequal length within a group, fail the job with the offending line quoted.
    """
    parsed = parse_vector_column(seeds, "value", [group, "file_name", "line_no", "value"])
    kept = parsed.where(F.col("status") != VECTOR_STATUS_BLANK)
    checked = kept.select(
        group,
        "file_name",
        "line_no",
        F.when(
            F.col("status") != VECTOR_STATUS_OK,
            F.raise_error(F.concat(F.lit("malformed seed line: "), F.col("value"))),
        )
        .otherwise(F.col("features"))
        .alias("centroid"),
    )
    per_group = Window.partitionBy(group)
    numbered = checked.select(
        group,
        F.row_number().over(per_group.orderBy("file_name", "line_no")).cast("int").alias("cluster_id"),
        "centroid",
        F.min(F.size("centroid")).over(per_group).alias("lo"),
        F.max(F.size("centroid")).over(per_group).alias("hi"),
    )
    return numbered.select(
        group,
        "cluster_id",
        F.when(
            F.col("lo") != F.col("hi"),
            F.raise_error(F.concat(F.lit("seeds of unequal length in "), F.col(group).cast("string"))),
        )
        .otherwise(F.col("centroid"))
        .alias("centroid"),
    )


def parse_points(points: DataFrame, dims: DataFrame, group: str = "dataset") -> DataFrame:
    """Every point line with ``status`` and ``features`` (null unless ``ok``).

    ``dims`` is ``(group, dims)``, one row per group, so it is broadcast.  A well-formed
    line with another number of values than its group's dimension (or a group without
    seeds) gets ``wrong_dimension``.
    """
    joined = points.join(F.broadcast(dims), group, "left")
    parsed = parse_vector_column(joined, "value", [*points.columns, "dims"])
    status = (
        F.when(
            (F.col("status") == VECTOR_STATUS_OK)
            & (F.col("dims").isNull() | (F.size("features") != F.col("dims"))),
            F.lit(VECTOR_STATUS_WRONG_DIMENSION),
        ).otherwise(F.col("status"))
    )
    return parsed.select(
        *points.columns,
        "dims",
        once(
            status.alias("status"),
            F.when(status == VECTOR_STATUS_OK, F.col("features")).alias("features"),
        ),
    )


def valid_points(points: DataFrame, dims: DataFrame, group: str = "dataset") -> DataFrame:
    """Only the usable points: the input columns plus ``features``."""
    parsed = parse_points(points, dims, group)
    return parsed.where(F.col("status") == VECTOR_STATUS_OK).select(*points.columns, "features")


def rejected_points(points: DataFrame, dims: DataFrame, group: str = "dataset") -> DataFrame:
    """Non-blank lines that cannot be used, with ``reason`` (``bad_number`` or ``wrong_dimension``)."""
    parsed = parse_points(points, dims, group)
    return parsed.where(
        F.col("status").isin(VECTOR_STATUS_BAD, VECTOR_STATUS_WRONG_DIMENSION)
    ).select(*points.columns, F.col("status").alias("reason"))


def centroid_line(cluster_id: str = "cluster_id", centroid: str = "centroid"):
    """``cluster_id<TAB>x,y,...,`` with shortest round-trip doubles."""
    return F.concat(F.col(cluster_id).cast("string"), F.lit("\t"), vector_text(F.col(centroid)))


def write_centroids(centroids: DataFrame, path: str, iteration: int | None = None) -> str:
    """Write ``cluster_id<TAB>x,y,...,`` lines (under ``<path>/i<iteration>`` if given).

    Fails if the target folder exists.  Centroid sets are small (k rows), so one file
    is written, in cluster id order.
    """
    target = path if iteration is None else f"{path.rstrip('/')}/i{iteration}"
    (
        centroids.coalesce(1)
        .sortWithinPartitions("cluster_id")
        .select(centroid_line().alias("value"))
        .write.mode("errorifexists")
        .text(target)
    )
    return target


def centroid_text(cluster_id: int, centroid: list[float]) -> str:
    """``cluster_id<TAB>x,y,...,`` for a centroid held on the driver."""
    return f"{cluster_id}\t" + "".join(java_double_text(float(x)) + "," for x in centroid)


def write_lines(spark: SparkSession, lines: list[tuple[str]], path: str, mode: str = "errorifexists") -> str:
    """Write a few driver-side text lines as one file in the folder ``path``."""
    spark.createDataFrame(lines, "value string").coalesce(1).write.mode(mode).text(path)
    return path


def add_lines(spark: SparkSession, lines: list[tuple[str]], path: str) -> str:
    """Write a few driver-side text lines as one file in the folder ``path``, without a Spark job.

    For very many small files.  The file is moved into place as a whole: if it is there, it is
    complete.  It goes through Hadoop's file systems, so ``path`` can be wherever Spark writes.
    """
    hadoop = spark._jvm.org.apache.hadoop.fs
    files = hadoop.Path(path).getFileSystem(spark._jsc.hadoopConfiguration())
    name = uuid.uuid4()
    begun, done = hadoop.Path(f"{path}/_part-{name}"), hadoop.Path(f"{path}/part-00000-{name}.txt")
    out = files.create(begun)
    out.write("".join(f"{line}\n" for (line,) in lines).encode())
    out.close()
    if not files.rename(begun, done):
        raise OSError(f"cannot write {done}")
    files.create(hadoop.Path(f"{path}/_SUCCESS")).close()
    return path


def parse_centroid_line(line) -> tuple:
    """Columns ``cluster_id`` and ``centroid`` of a ``cluster_id<TAB>x,y,...,`` line.

    One trailing CR and the empty field after the last comma are dropped.  A line that
    does not have this form fails the job with the line quoted.
    """
    text = strip_trailing_cr(line)
    head = F.substring_index(text, "\t", 1)
    body = F.regexp_extract(text, r"(?s)^[^\t]*\t(.*)\z", 1)
    fields = F.split(body, ",", -1)
    fields = F.when(F.element_at(fields, -1) == "", F.slice(fields, 1, F.size(fields) - 1)).otherwise(fields)
    decimal = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
    values = F.transform(fields, lambda f: F.when(f.rlike(decimal), f.try_cast("double")))
    ok = (
        (F.instr(text, "\t") > 0)
        & head.rlike(r"^[+-]?[0-9]+\z")
        & (F.size(fields) > 0)
        & F.forall(values, lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    )
    fail = F.raise_error(F.concat(F.lit("malformed centroid line: "), text))
    cluster_id = F.when(ok, head.cast("int")).otherwise(fail.cast("int"))
    centroid = F.when(ok, values).otherwise(fail.cast("array<double>"))
    return cluster_id, centroid


def read_centroid_files(spark: SparkSession, path: str) -> DataFrame:
    """``(cluster_id, centroid)`` from the centroid text files under ``path``."""
    lines = spark.read.text(path)
    cluster_id, centroid = parse_centroid_line(F.col("value"))
    return lines.select(cluster_id.alias("cluster_id"), centroid.alias("centroid"))
