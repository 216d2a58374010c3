"""Counting corpus lines as they arrive.

Lines land as parquet files (the ``corpus_lines`` schema) in a landing folder; every
job here reads that folder as a stream, drops redeliveries by ``line_id`` and keeps its
results in tables it owns.  Each job runs with ``trigger(availableNow=True)``: it
processes what has landed and stops, and a later run with the same checkpoint folder
resumes exactly where it stopped, so a job can be stopped and restarted without loss
or double counting.

Deduplication keeps every seen ``line_id`` in the state store; on a cluster, use the
RocksDB state store provider so that this state lives on local disk rather than on the
JVM heap.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lexmeans.operators.ranking import top_counts
from lexmeans.operators.words import count_words, tokenize
from lexmeans.session import existing_paths

CORPUS_SCHEMA = (
    "line_id bigint, file_name string, line_no bigint, lang string, text string, "
    "written_at timestamp, arrived_at timestamp"
)


def read_arrivals(spark: SparkSession, landing_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The landing folder as a stream of corpus lines."""
    reader = spark.readStream.schema(CORPUS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing_dir)


def _finish(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_lines(
    spark: SparkSession, landing_dir: str, lines_dir: str, checkpoint_dir: str, files_per_batch: int | None = 1
) -> None:
    """Append every newly arrived, not yet seen line to the stored lines table.

    The parquet sink and the checkpoint together give exactly-once appends: a restarted
    run neither loses nor repeats lines.
    """
    stream = read_arrivals(spark, landing_dir, files_per_batch).dropDuplicates(["line_id"])
    query = (
        stream.writeStream.format("parquet")
        .option("path", lines_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _finish(query)


def _changelog_writer(changes_dir: str):
    """``foreachBatch`` sink: append each batch's changed counts to the changelog once."""

    def write(updates: DataFrame, batch_id: int) -> None:
        spark = updates.sparkSession
        # A replayed micro-batch carries the same rows.  Each attempt writes its own
        # folder and a batch with a committed attempt is skipped, so every batch lands
        # exactly once and an attempt cut off mid-write (no _SUCCESS, no visible files)
        # neither blocks the replay nor needs removing.
        if not _committed(spark, f"{changes_dir}/batch={batch_id}"):
            updates.withColumn("batch", F.lit(batch_id)).write.mode("errorifexists").parquet(
                f"{changes_dir}/batch={batch_id}/attempt={uuid.uuid4().hex}"
            )

    return write


def _committed(spark: SparkSession, batch_dir: str) -> bool:
    return bool(existing_paths(spark, f"{batch_dir}/attempt=*/_SUCCESS"))


def latest_counts(spark: SparkSession, changes_dir: str) -> DataFrame:
    """The counts table: for each word, the count written by the latest batch."""
    changes = spark.read.parquet(changes_dir)
    return changes.groupBy("word").agg(F.max_by("cnt", "batch").alias("cnt"))


def latest_top(spark: SparkSession, top_dir: str) -> DataFrame:
    """The most recently published top list."""
    tops = spark.read.parquet(top_dir)
    last = tops.agg(F.max("batch")).scalar()
    return tops.where(F.col("batch") == last).select("rank", "word", "cnt")


def running_word_counts(
    spark: SparkSession,
    landing_dir: str,
    changes_dir: str,
    checkpoint_dir: str,
    files_per_batch: int | None = 1,
) -> None:
    """Keep word counts of all distinct lines up to date as lines arrive.

    A stateful aggregation counts words; every micro-batch emits the words whose count
    changed (update mode) and appends them to a changelog under ``changes_dir``, from
    which :func:`latest_counts` reads the current table.
    """
    lines = read_arrivals(spark, landing_dir, files_per_batch).dropDuplicates(["line_id"])
    counts = count_words(tokenize(lines.select("text"), "text"))
    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(_changelog_writer(changes_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    _finish(query)


def _top_list_writer(top_dir: str, n: int):
    """``foreachBatch`` sink: rank the full current counts and publish the top list once."""

    def write(counts: DataFrame, batch_id: int) -> None:
        spark = counts.sparkSession
        if not _committed(spark, f"{top_dir}/batch={batch_id}"):
            top_counts(counts, n).withColumn("batch", F.lit(batch_id)).write.mode("errorifexists").parquet(
                f"{top_dir}/batch={batch_id}/attempt={uuid.uuid4().hex}"
            )

    return write


def running_top_words(
    spark: SparkSession,
    landing_dir: str,
    top_dir: str,
    checkpoint_dir: str,
    n: int = 20,
    files_per_batch: int | None = 1,
) -> None:
    """Publish the current top ``n`` distinct word counts after every micro-batch.

    The word counts live in the aggregation's state store; in complete output mode each
    batch hands the whole current count table to the sink, which ranks it with a bounded
    top-k.  The cost per batch is set by the vocabulary, not by the stream's history.
    """
    lines = read_arrivals(spark, landing_dir, files_per_batch).dropDuplicates(["line_id"])
    counts = count_words(tokenize(lines.select("text"), "text"))
    query = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_top_list_writer(top_dir, n))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    _finish(query)


def hourly_counts_with_watermark(
    spark: SparkSession,
    landing_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    delay: str = "2 hours",
    files_per_batch: int | None = 1,
) -> None:
    """Hourly word counts by writing time, each hour closed once the watermark passes it.

    The watermark trails the latest ``written_at`` seen by ``delay``; a line arriving
    after its hour has closed is dropped, and deduplication state older than the
    watermark is released.  Closed hours are appended to ``out_dir`` as parquet.
    """
    lines = (
        read_arrivals(spark, landing_dir, files_per_batch)
        .withWatermark("written_at", delay)
        .dropDuplicatesWithinWatermark(["line_id"])
    )
    tokens = tokenize(lines.select("written_at", "text"), "text", ["written_at"])
    hourly = tokens.groupBy(F.window("written_at", "1 hour").alias("w"), "word").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    query = (
        hourly.select(F.col("w.start").alias("window_start"), "word", "cnt")
        .writeStream.format("parquet")
        .option("path", out_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    _finish(query)
