"""The corpus as stored lines.

``corpus_lines`` may hold a line more than once: a redelivery is an exact copy of the
first delivery and shares its ``line_id``.  Every counting job reads each line once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmeans.functions.text import strip_trailing_cr
from lexmeans.session import read_table


# Consecutive line numbers of a file that stay together, and lines for each task.
_LINES_A_CHUNK = 2048
_LINES_A_PART = 50_000


def corpus_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_lines")


def distinct_lines(lines: DataFrame, *columns: str) -> DataFrame:
    """One row per ``line_id`` with the requested columns.

    Copies of a line are identical, so a plain ``distinct`` over the projected columns
    removes redeliveries.  Grouping on all columns keeps the work in a hash aggregate with
    a map-side partial step; only the projected columns are scanned and shuffled.
    """
    cols = ["line_id", *[c for c in columns if c != "line_id"]]
    return lines.select(*cols).distinct()


def part_count(lines: DataFrame) -> int:
    """Into how many parts to deal the words of ``lines``, so that a task's memory stays the same on a larger corpus."""
    return max(lines.sparkSession.sparkContext.defaultParallelism, lines.count() // _LINES_A_PART + 1)


def with_chunk(lines: DataFrame) -> DataFrame:
    """``lines`` with ``chunk``, the same for neighbouring lines of a file and ascending with ``line_no``."""
    return lines.withColumn("chunk", F.coalesce(F.floor(F.col("line_no") / _LINES_A_CHUNK), F.lit(-(1 << 62))))


def neighbouring_lines(lines: DataFrame, parts: int, *columns: str) -> DataFrame:
    """:func:`distinct_lines` with ``file_name`` and ``chunk``, each chunk of a file in one of ``parts`` partitions.

    Words that recur in a chunk can then be combined before they are shuffled.
    """
    cols = list(dict.fromkeys(["line_id", "file_name", *columns, "chunk"]))
    return with_chunk(lines).select(*cols).repartition(parts, "file_name", "chunk").distinct()


def read_lines(lines: DataFrame) -> DataFrame:
    """The corpus as a line reader returns it: one row per line, one trailing CR removed."""
    return distinct_lines(lines, "file_name", "line_no", "text").select(
        "line_id", "file_name", "line_no", strip_trailing_cr("text").alias("line")
    )
