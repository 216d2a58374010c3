"""Corpus lines stored in buckets of ``line_id``.

Every copy of a line lies in the same bucket, so a job that reads each line once compares
lines within a bucket and moves no text between tasks.  Deliveries are appended as they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmeans.session import new_output_dir


def store_lines(lines: DataFrame, table: str, path: str | None = None, buckets: int | None = None) -> DataFrame:
    """Appends ``lines`` to the bucketed table named ``table`` and returns the whole table.

    A new table takes ``buckets`` buckets, by default as many as the session has shuffle
    partitions, and lies under ``path`` or in a new folder of the shared storage.  For a table
    that exists, both are as they were when it was made.  A null ``line_id`` is an id like others.
    """
    spark = lines.sparkSession
    if spark.catalog.tableExists(table):
        detail = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
        path, buckets = detail["Location"], int(detail["Num Buckets"])
    else:
        path = path or new_output_dir(spark, "lines")
        buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Sent to their buckets first: one file for each bucket and delivery, not one for each task.
    sent = lines.repartition(buckets, F.col("line_id"))
    sent.write.bucketBy(buckets, "line_id").sortBy("line_id").mode("append").option("path", path).saveAsTable(table)
    return read_stored_lines(spark, table)


def read_stored_lines(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table)
