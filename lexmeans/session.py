"""Session-level helpers: where jobs write their outputs and how small sides are sized.

Jobs never invent a machine-local folder.  Outputs that a caller does not place
explicitly go to a fresh sub-folder of the shared folder the cluster names in
``spark.checkpoint.dir``; that folder must be visible to every executor.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Centroid sets that take more bytes than this are joined without a broadcast.
BROADCAST_BYTE_LIMIT = 64 << 20


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for job outputs.

    This is the session's checkpoint folder (``spark.checkpoint.dir``).
    """
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("no shared folder: set spark.checkpoint.dir")
    return base.rstrip("/")


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A path that does not exist yet, under the shared folder, for one job's output."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table: ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to a new folder in the shared storage, and read back.

    Cuts the lineage: a lost executor costs a read of the files, not a recomputation, and
    columns that depend on how rows were partitioned keep their values.
    """
    path = new_output_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Use every core for a scan that has fewer splits than the cluster has cores.

    Large inputs arrive in many splits and pass through unchanged.  An input with fewer
    splits than cores is at most a few splits in size, so the round-robin repartition
    that lets per-row parsing use all cores is cheap.  The target is capped by
    ``spark.sql.shuffle.partitions`` so a large cluster does not cut a small input into
    thousands of near-empty tasks.
    """
    spark = df.sparkSession
    target = min(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def existing_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob ``pattern`` (empty if none), on any file system."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(path)
    return [s.getPath().toString() for s in statuses] if statuses else []
