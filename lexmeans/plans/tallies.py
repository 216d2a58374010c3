"""Jobs over ``tally_lines``: the lines of saved ``word<TAB>count`` files.

A tally line's ``shard`` is its file, ``counts/<day>/<job>/part-<r>``; a job directory
holds the part files of one counting run, and within a job a word lives in one part
file only.  Lines are parsed by :mod:`lexmeans.sources.count_files`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmeans.operators.ranking import merge_top_counts as merge_candidates
from lexmeans.operators.ranking import top_counts as rank_counts
from lexmeans.plans.corpus import WORD_COUNT_SQL, corpus_word_counts
from lexmeans.session import new_output_dir, read_table
from lexmeans.sources.count_files import bad_counts, good_counts, parse_counts


def tally_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tally_lines")


def _parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return good_counts(tally_lines(spark, tables_dir), keep=("tally_id", "shard"))


def merged_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, cnt)`` summed over every parsed line of every saved file."""
    return _parsed(spark, tables_dir).groupBy("word").agg(F.sum("cnt").cast("long").alias("cnt"))


def read_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse count lines: ``tally_id, shard, word, cnt`` for every line that parses.

    Writes ``<out>/counts`` (the parsed table) and ``<out>/rejected`` (malformed lines
    with id, text and reason) as parquet, reading the input once for each, so that nothing
    has to be held; returns the counts table as written.
    """
    out = out_dir or new_output_dir(spark, "tallies")
    parsed = parse_counts(tally_lines(spark, tables_dir), keep=("tally_id", "shard"))
    parsed.where(F.col("reason").isNull()).select("tally_id", "shard", "word", "cnt").write.parquet(f"{out}/counts")
    parsed.where(F.col("reason").isNotNull()).select("tally_id", "shard", "line", "reason").write.parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/counts")


def tally_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that do not parse: ``tally_id, shard, line, reason`` (``no_tab`` or ``bad_count``)."""
    return bad_counts(tally_lines(spark, tables_dir), keep=("tally_id", "shard"))


def merge_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One total per byte-exact word: ``word, cnt, files`` (files: distinct shards)."""
    per_file = _parsed(spark, tables_dir).groupBy("word", "shard").agg(F.sum("cnt").alias("cnt"))
    return per_file.groupBy("word").agg(
        F.sum("cnt").cast("long").alias("cnt"), F.count(F.lit(1)).alias("files")
    )


def top_counts(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` highest distinct merged counts, one word each, ascending: ``rank, word, cnt``."""
    return rank_counts(merged_counts(spark, tables_dir), n).orderBy("cnt")


def merge_top_counts(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Per counting job, merge its part files' top-``n`` lists: ``job, rank, word, cnt``.

    Each part file contributes its ``n`` highest distinct counts as candidates; the job's
    list is the top ``n`` of the candidates summed per word.  This equals the top of the
    job's full counts because a word lives in one part file of a job.
    """
    parsed = _parsed(spark, tables_dir).withColumn(
        "job", F.regexp_extract("shard", r"^(.*)/[^/]*\z", 1)
    )
    per_file = parsed.groupBy("job", "shard", "word").agg(F.sum("cnt").cast("long").alias("cnt"))
    candidates = rank_counts(per_file, n, ["job", "shard"]).select("job", "word", "cnt")
    return merge_candidates(candidates, n, ["job"])


def top_counts_by_day(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Per day of saved counting jobs: ``day, rank, word, cnt``."""
    parsed = _parsed(spark, tables_dir).withColumn("day", F.get(F.split("shard", "/"), 1))
    per_day = parsed.groupBy("day", "word").agg(F.sum("cnt").cast("long").alias("cnt"))
    return rank_counts(per_day, n, ["day"])


def upsert_word_totals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the corpus's word counts into the saved totals: ``word, old_cnt, added, cnt``.

    Old totals and new counts are stacked and summed in one aggregation keyed by word
    (a union, not a full outer join), and the new totals table is written to
    ``<out>/totals``; the result is read back from it.
    """
    out = out_dir or new_output_dir(spark, "totals")
    old = merged_counts(spark, tables_dir).select(
        "word", F.col("cnt").alias("old_cnt"), F.lit(0).cast("long").alias("added")
    )
    added = corpus_word_counts(spark, tables_dir).select(
        "word", F.lit(0).cast("long").alias("old_cnt"), F.col("cnt").alias("added")
    )
    totals = old.unionByName(added).groupBy("word").agg(
        F.sum("old_cnt").cast("long").alias("old_cnt"), F.sum("added").cast("long").alias("added")
    )
    totals.select("word", "old_cnt", "added", (F.col("old_cnt") + F.col("added")).alias("cnt")).write.mode(
        "errorifexists"
    ).parquet(f"{out}/totals")
    return spark.read.parquet(f"{out}/totals")


# ----------------------------------------------------------------------------- reference SQL

_PARSED_SQL = (
    "WITH l AS (SELECT tally_id, shard, line, "
    "CASE WHEN suffix(line, chr(13)) THEN line[1:length(line) - 1] ELSE line END AS t FROM tally_lines), "
    "f AS (SELECT *, string_split(t, chr(9)) AS parts FROM l), "
    "parsed AS (SELECT tally_id, shard, line, parts[1] AS word, "
    "CASE WHEN NOT contains(t, chr(9)) THEN 'no_tab' "
    "WHEN regexp_full_match(parts[2], '[+-]?[0-9]+') AND TRY_CAST(parts[2] AS BIGINT) IS NOT NULL THEN NULL "
    "ELSE 'bad_count' END AS reason, "
    "CASE WHEN contains(t, chr(9)) AND regexp_full_match(parts[2], '[+-]?[0-9]+') "
    "THEN TRY_CAST(parts[2] AS BIGINT) END AS cnt FROM f) "
)

PARSED_COUNTS_SQL = _PARSED_SQL + "SELECT tally_id, shard, word, cnt FROM parsed WHERE reason IS NULL"

REJECTED_COUNTS_SQL = _PARSED_SQL + "SELECT tally_id, shard, line, reason FROM parsed WHERE reason IS NOT NULL"

MERGED_COUNTS_SQL = (
    _PARSED_SQL
    + "SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt, CAST(count(DISTINCT shard) AS BIGINT) AS files "
    "FROM parsed WHERE reason IS NULL GROUP BY word"
)

TOP_MERGED_COUNTS_SQL = (
    _PARSED_SQL
    + ", counts AS (SELECT word, sum(cnt) AS cnt FROM parsed WHERE reason IS NULL GROUP BY word) "
    "SELECT CAST(row_number() OVER (ORDER BY cnt DESC) AS INTEGER) AS rank, word, CAST(cnt AS BIGINT) AS cnt "
    "FROM (SELECT cnt, max(word) AS word FROM counts GROUP BY cnt) QUALIFY rank <= 100 ORDER BY cnt"
)

JOB_TOP_COUNTS_SQL = (
    _PARSED_SQL
    + ", counts AS (SELECT regexp_extract(shard, '^(.*)/[^/]*$', 1) AS job, word, sum(cnt) AS cnt "
    "FROM parsed WHERE reason IS NULL GROUP BY ALL) "
    "SELECT job, CAST(row_number() OVER (PARTITION BY job ORDER BY cnt DESC) AS INTEGER) AS rank, word, "
    "CAST(cnt AS BIGINT) AS cnt FROM (SELECT job, cnt, max(word) AS word FROM counts GROUP BY job, cnt) "
    "QUALIFY rank <= 20"
)

DAY_TOP_COUNTS_SQL = (
    _PARSED_SQL
    + ", counts AS (SELECT split_part(shard, '/', 2) AS day, word, sum(cnt) AS cnt "
    "FROM parsed WHERE reason IS NULL GROUP BY ALL) "
    "SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY cnt DESC) AS INTEGER) AS rank, word, "
    "CAST(cnt AS BIGINT) AS cnt FROM (SELECT day, cnt, max(word) AS word FROM counts GROUP BY day, cnt) "
    "QUALIFY rank <= 20"
)

NEW_TOTALS_SQL = (
    _PARSED_SQL
    + ", old AS (SELECT word, sum(cnt) AS old_cnt FROM parsed WHERE reason IS NULL GROUP BY word), "
    "added AS (SELECT word, cnt AS added FROM (" + WORD_COUNT_SQL + ")) "
    "SELECT coalesce(o.word, a.word) AS word, CAST(coalesce(old_cnt, 0) AS BIGINT) AS old_cnt, "
    "CAST(coalesce(added, 0) AS BIGINT) AS added, CAST(coalesce(old_cnt, 0) + coalesce(added, 0) AS BIGINT) AS cnt "
    "FROM old o FULL OUTER JOIN added a ON o.word = a.word"
)
