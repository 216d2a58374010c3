"""Incremental word count over arrival time with saved state.

A run counts the distinct lines that arrived in its time range and have not been
counted before, then saves two tables: the processed ``line_id``s and the word counts.
The next run starts from that saved state, so a line whose copies arrive on both sides
of a cut-off is counted once, and no line is skipped.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmeans.operators.words import count_words, tokenize
from lexmeans.plans.corpus import DAY_MICROS, TOKENS_SQL
from lexmeans.session import existing_paths, new_output_dir
from lexmeans.sources.corpus import corpus_lines

REPORTED = ("lines", "tokens", "new_words", "vocabulary", "total")
RUN_SCHEMA = "day int, folder string, " + ", ".join(f"{c} long" for c in REPORTED)
TOTALS_SCHEMA = "word string, cnt long, first_run int"

# Cut-off between the first and the second run of the checkpointed count.
DEFAULT_CUT = datetime(2026, 3, 16, tzinfo=timezone.utc)


def count_arrivals(arrived: DataFrame, earlier: Sequence[str], folder: str, run: int) -> None:
    """Count the lines of ``arrived`` that no run saved in the folders ``earlier`` has counted.

    Writes to ``folder`` the ids of these lines (``ids``) and then the word totals of all runs
    so far (``totals``, with the number of the run that met the word first).  New lines are
    found with an anti-join on ``line_id`` (a keyed shuffle join, no broadcast of the growing
    id set).
    """
    spark = arrived.sparkSession
    ids = arrived.select("line_id").distinct()
    if earlier:
        seen = spark.read.schema("line_id long").parquet(*(f"{f}/ids" for f in earlier))
        ids = ids.join(seen, "line_id", "left_anti")
    ids.write.parquet(f"{folder}/ids")
    ids = spark.read.schema("line_id long").parquet(f"{folder}/ids")
    fresh = arrived.select("line_id", "text").distinct().join(ids, "line_id", "left_semi")
    words = count_words(tokenize(fresh, "text")).withColumn("first_run", F.lit(run))
    if earlier:
        words = words.unionByName(spark.read.schema(TOTALS_SCHEMA).parquet(f"{earlier[-1]}/totals"))
    words.groupBy("word").agg(F.sum("cnt").alias("cnt"), F.min("first_run").alias("first_run")).write.parquet(f"{folder}/totals")


def word_count_checkpointed(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, cut: datetime = DEFAULT_CUT
) -> DataFrame:
    """Count lines arriving before ``cut``, stop, restart from the saved state, finish.

    Returns the final ``word, cnt``, equal to one batch count over all distinct lines.
    Called again with the same ``state_dir``, it keeps the runs that were saved whole and
    does only the others.
    """
    root = state_dir or new_output_dir(spark, "incremental")
    lines = corpus_lines(spark, tables_dir)
    before = F.col("arrived_at") < F.lit(cut).cast("timestamp")
    folders: list[str] = []
    for run, arrived in enumerate((lines.where(before), lines.where(~before)), 1):
        # The totals are written last.
        saved = existing_paths(spark, f"{root}/run-{run}-*/totals/_SUCCESS")
        if saved:
            folders.append(saved[0].removesuffix("/totals/_SUCCESS"))
            continue
        folder = f"{root}/run-{run}-{uuid.uuid4().hex[:12]}"
        count_arrivals(arrived, folders, folder, run)
        folders.append(folder)
    return spark.read.schema(TOTALS_SCHEMA).parquet(f"{folders[-1]}/totals").select("word", "cnt")


def word_count_daily_runs(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """One run for each UTC day on which lines arrived, each continuing from the saved state.

    Returns ``run_date, lines, tokens, new_words, vocabulary, total`` for every run so far.
    Called again with the same ``state_dir``, it runs only the days that are not done.

    A run writes its line ids and the new word totals to a folder of its own and then adds
    one row to ``runs``.  Only folders named there count, so a run that was stopped
    leaves nothing behind that is read again, and repeating it counts nothing twice.
    """
    root = state_dir or new_output_dir(spark, "daily-runs")
    lines = corpus_lines(spark, tables_dir)
    day = F.floor(F.unix_micros("arrived_at") / F.lit(DAY_MICROS)).cast("int")
    done = sorted(spark.read.schema(RUN_SCHEMA).parquet(f"{root}/runs").collect()) if existing_paths(spark, f"{root}/runs") else []
    finished = {r["day"] for r in done}
    folders = [r["folder"] for r in done]
    total = done[-1]["total"] if done else 0
    for today in sorted(r["day"] for r in lines.select(day.alias("day")).distinct().collect()):
        if today in finished:
            continue
        folder = f"{root}/{today}-{uuid.uuid4().hex[:12]}"
        start, end = (F.timestamp_micros(F.lit(d * DAY_MICROS)) for d in (today, today + 1))
        arrived = lines.where((F.col("arrived_at") >= start) & (F.col("arrived_at") < end))
        count_arrivals(arrived, folders, folder, today)
        ids = spark.read.schema("line_id long").parquet(f"{folder}/ids")
        report = (
            spark.read.schema(TOTALS_SCHEMA)
            .parquet(f"{folder}/totals")
            .agg(
                F.coalesce(F.sum("cnt"), F.lit(0)).alias("total"),
                F.count(F.lit(1)).alias("vocabulary"),
                F.count_if(F.col("first_run") == today).alias("new_words"),
            )
            .first()
        )
        row = (today, folder, ids.count(), report["total"] - total, report["new_words"], report["vocabulary"], report["total"])
        spark.createDataFrame([row], RUN_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/runs")
        folders.append(folder)
        total = report["total"]
    if not folders:
        return spark.createDataFrame([], RUN_SCHEMA).select(F.date_from_unix_date("day").alias("run_date"), *REPORTED)
    return spark.read.schema(RUN_SCHEMA).parquet(f"{root}/runs").select(F.date_from_unix_date("day").alias("run_date"), *REPORTED)


DAILY_RUNS_SQL = f"""
WITH arrivals AS (SELECT line_id, epoch_us(arrived_at) // {DAY_MICROS} AS day FROM corpus_lines),
firsts AS (SELECT line_id, min(day) AS day FROM arrivals GROUP BY line_id),
tokens AS (SELECT day, word FROM ({TOKENS_SQL}) JOIN firsts USING (line_id)),
per_day AS (
  SELECT day,
         (SELECT count(*) FROM firsts f WHERE f.day = d.day) AS lines,
         (SELECT count(*) FROM tokens t WHERE t.day = d.day) AS tokens,
         (SELECT count(*) FROM (SELECT word, min(day) AS day FROM tokens GROUP BY word) w WHERE w.day = d.day) AS new_words
  FROM (SELECT DISTINCT day FROM arrivals) d
)
SELECT DATE '1970-01-01' + day::INT AS run_date, lines, tokens, new_words,
       (sum(new_words) OVER (ORDER BY day))::BIGINT AS vocabulary, (sum(tokens) OVER (ORDER BY day))::BIGINT AS total
FROM per_day
"""
