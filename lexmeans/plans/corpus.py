"""Jobs over ``corpus_lines``: stored lines of plain-text book files.

Every job reads each ``line_id`` once (redeliveries are exact copies) and splits text
into words as described in :mod:`lexmeans.functions.text`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmeans.functions.text import normalize, pieces, strip_piece
from lexmeans.operators.ranking import sort_counts as sort_vocabulary
from lexmeans.operators.ranking import top_counts
from lexmeans.operators.words import count_words, merge_counts, tokenize
from lexmeans.session import new_output_dir, stored
from lexmeans.sources.corpus import corpus_lines, distinct_lines, neighbouring_lines, part_count
from lexmeans.sources.corpus import read_lines as corpus_as_lines
from lexmeans.sources.count_files import good_counts, write_counts
from lexmeans.sources.line_store import store_lines
from lexmeans.sources.vectors import write_lines

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 86_400_000_000


def _lines(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return distinct_lines(corpus_lines(spark, tables_dir), *columns)


def _tokens(spark: SparkSession, tables_dir: str, *keep: str) -> DataFrame:
    return tokenize(_lines(spark, tables_dir, "text", *keep), "text", keep)


def corpus_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(word, cnt)`` over the distinct lines of the corpus."""
    return count_words(_tokens(spark, tables_dir))


# ----------------------------------------------------------------------------- lines


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus as a plain line reader sees it: ``line_id, file_name, line_no, line``."""
    return corpus_as_lines(corpus_lines(spark, tables_dir))


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each line lower-cased with punctuation turned into spaces: ``line_id, text``."""
    lines = _lines(spark, tables_dir, "text")
    return lines.select("line_id", normalize("text").alias("text"))


def tokenize_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word occurrence: ``line_id, token_no, word``."""
    lines = _lines(spark, tables_dir, "text")
    return tokenize(lines, "text", ["line_id"], positions=True)


# ----------------------------------------------------------------------------- counts


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every normalized word: ``word, cnt``."""
    return corpus_word_counts(spark, tables_dir)


def word_count_from_store(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Store the corpus in buckets, then count its words without moving any text: ``word, cnt``.

    ``table`` names the store that the lines are added to; by default it is a new one.  Lines that
    were delivered before, now or earlier, count once.
    """
    lines = corpus_lines(spark, tables_dir).select("line_id", "file_name", "line_no", "lang", "text", "written_at")
    held = store_lines(lines, table or f"lines_{uuid.uuid4().hex}")
    return count_words(tokenize(distinct_lines(held, "text")))


def sort_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None) -> DataFrame:
    """The vocabulary in UTF-8 byte order with positions: ``word, cnt, pos``.

    The numbered vocabulary is written under ``work_dir`` (a new folder in the shared
    folder by default) so that positions are fixed once computed.
    """
    return sort_vocabulary(corpus_word_counts(spark, tables_dir), work_dir or new_output_dir(spark, "vocabulary"))


def word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per file: ``file_name, word, cnt``.

    Words are counted in each chunk of a file before they are shuffled.  They are dealt by
    word alone, so one very large file spreads over all reducers, and jobs that compare a
    word's files need no further shuffle.
    """
    lines = corpus_lines(spark, tables_dir)
    parts = part_count(lines)
    words = tokenize(neighbouring_lines(lines, parts, "text"), "text", ["file_name", "chunk"])
    return merge_counts(count_words(words, ["file_name", "chunk"]).repartition(parts, "word"), ["file_name"])


def hourly_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts per UTC hour of writing time: ``window_start, word, cnt``.

    The hour comes from ``written_at`` alone, so lines that arrive late count in the hour
    they were written.  The window start is computed from epoch microseconds and does
    not depend on the session time zone.
    """
    lines = _lines(spark, tables_dir, "text", "written_at").withColumn(
        "window_start",
        F.timestamp_micros(
            F.floor(F.unix_micros("written_at") / F.lit(HOUR_MICROS)).cast("long") * HOUR_MICROS
        ),
    )
    return count_words(tokenize(lines, "text", ["window_start"]), ["window_start"])


def word_count_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count lower-cased words with punctuation kept and write byte-sorted count files.

    Returns the counts as written: ``word, cnt``.
    """
    path = out_dir or new_output_dir(spark, "word-count")
    lines = _lines(spark, tables_dir, "text")
    # Not read back from the text: a reader would drop a byte order mark that begins a word.
    counts = stored(count_words(tokenize(lines, "text", normalized=False)), "kept-counts")
    write_counts(counts, path, sort_by_word=True)
    return counts


def write_corpus_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the corpus word counts as ``word<TAB>cnt`` files; return the lines written."""
    path = out_dir or new_output_dir(spark, "counts")
    counts = stored(corpus_word_counts(spark, tables_dir), "kept-counts")
    write_counts(counts, path)
    return counts.select(F.concat("word", F.lit("\t"), F.col("cnt").cast("string")).alias("line"))


# ----------------------------------------------------------------------------- rankings


def top_words(spark: SparkSession, tables_dir: str, out_dir: str | None = None, n: int = 20) -> DataFrame:
    """The ``n`` highest distinct word counts, one word each: ``rank, word, cnt``.

    The list (at most ``n`` rows, so it is safe to bring to the driver) is written as
    one ``word<TAB>cnt`` file in ascending count order, from rank n up to rank 1.
    """
    path = out_dir or new_output_dir(spark, "top-words")
    top = top_counts(corpus_word_counts(spark, tables_dir), n).collect()
    ascending = sorted(top, key=lambda r: r["cnt"])
    write_lines(spark, [(f"{r['word']}\t{r['cnt']}",) for r in ascending], path)
    return spark.createDataFrame(top, "rank int, word string, cnt bigint")


def top_words_rows_ties(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` words by count descending, then word: ``rank, word, cnt``."""
    return top_counts(corpus_word_counts(spark, tables_dir), n, ties="rows")


def top_words_by_lang(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Per language (null is its own group): ``lang, rank, word, cnt``."""
    counts = count_words(_tokens(spark, tables_dir, "lang"), ["lang"])
    return top_counts(counts, n, ["lang"])


def top_words_by_file(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Per file: ``file_name, rank, word, cnt``.

    A file may hold a large share of the corpus.  Its word counts are keyed by
    (file, word), which spreads it across reducers, and the per-file ranking only sees
    one row per distinct count, cut to ``n`` per task before the shuffle.
    """
    return top_counts(word_count_by_file(spark, tables_dir), n, ["file_name"])


def daily_top_words(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Per UTC calendar day of ``written_at``: ``day, rank, word, cnt``."""
    lines = _lines(spark, tables_dir, "text", "written_at").withColumn(
        "day",
        F.date_from_unix_date(F.floor(F.unix_micros("written_at") / F.lit(DAY_MICROS)).cast("int")),
    )
    counts = count_words(tokenize(lines, "text", ["day"]), ["day"])
    return top_counts(counts, n, ["day"])


# ----------------------------------------------------------------------------- profiles


def vocabulary_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language: ``lang, lines, tokens, words, singletons``.

    Line counts and word statistics come from two aggregates over the same distinct
    lines; Spark reuses the shuffle of the shared deduplication.
    """
    lines = _lines(spark, tables_dir, "text", "lang")
    per_lang = lines.groupBy("lang").agg(F.count(F.lit(1)).alias("lines"))
    counts = count_words(tokenize(lines, "text", ["lang"]), ["lang"])
    stats = counts.groupBy("lang").agg(
        F.sum("cnt").alias("tokens"),
        F.count(F.lit(1)).alias("words"),
        F.count(F.when(F.col("cnt") == 1, 1)).alias("singletons"),
    )
    joined = per_lang.join(stats, per_lang["lang"].eqNullSafe(stats["lang"]), "left")
    return joined.select(
        per_lang["lang"],
        "lines",
        F.coalesce("tokens", F.lit(0)).cast("long").alias("tokens"),
        F.coalesce("words", F.lit(0)).cast("long").alias("words"),
        F.coalesce("singletons", F.lit(0)).cast("long").alias("singletons"),
    )


def word_document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word: total count and number of files it occurs in: ``word, cnt, files``."""
    per_file = word_count_by_file(spark, tables_dir)
    return per_file.groupBy("word").agg(
        F.sum("cnt").cast("long").alias("cnt"), F.count(F.lit(1)).alias("files")
    )


def file_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: ``file_name, lines, wordless_lines, tokens, words, first_written, last_written``."""
    lines = corpus_lines(spark, tables_dir)
    parts = part_count(lines)
    # A line without words stays as one row without a place; other lines count by their first word.
    placed = neighbouring_lines(lines, parts, "text", "written_at").select(
        "file_name", "chunk", "written_at", F.posexplode_outer(pieces("text")).alias("place", "piece")
    )
    wordless = F.col("place").isNull()
    per_chunk = placed.groupBy("file_name", "chunk", strip_piece("piece").alias("word")).agg(
        F.count_if(wordless | (F.col("place") == 0)).alias("lines"),
        F.count_if(wordless).alias("wordless_lines"),
        F.count("place").alias("tokens"),
        F.min("written_at").alias("first_written"),
        F.max("written_at").alias("last_written"),
    )
    per_word = per_chunk.repartition(parts, "file_name", "word").groupBy("file_name", "word").agg(
        *(F.sum(c).alias(c) for c in ("lines", "wordless_lines", "tokens")),
        F.min("first_written").alias("first_written"),
        F.max("last_written").alias("last_written"),
    )
    return per_word.groupBy("file_name").agg(
        F.sum("lines").alias("lines"),
        F.sum("wordless_lines").alias("wordless_lines"),
        F.sum("tokens").alias("tokens"),
        F.count("word").alias("words"),
        F.min("first_written").alias("first_written"),
        F.max("last_written").alias("last_written"),
    )


def approx_distinct_words(spark: SparkSession, tables_dir: str, log_size: int = 14) -> DataFrame:
    """Estimated distinct words per file with a HyperLogLog sketch: ``file_name, words_est``.

    Memory per file and task is the sketch (``2**log_size`` small cells), however large the
    file.  The relative standard error is below 1%, and small counts are exact.
    """
    tokens = _tokens(spark, tables_dir, "file_name")
    return tokens.groupBy("file_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("word", F.lit(log_size))).alias("words_est")
    )


def approx_top_words(spark: SparkSession, tables_dir: str, share: float = 0.001) -> DataFrame:
    """Words holding at least ``share`` of all word occurrences: ``word, cnt_est``.

    The counts are exact; the corpus total is a scalar subquery over the same counts.
    """
    counts = corpus_word_counts(spark, tables_dir)
    total = counts.agg(F.sum("cnt")).scalar()
    return counts.where(F.col("cnt") >= total * F.lit(share)).select(
        "word", F.col("cnt").alias("cnt_est")
    )


# ----------------------------------------------------------------------------- delivery


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per file: ``file_name, deliveries, lines, redelivered, repeated_ids``.

    Only ids are shuffled: copies are counted per (file, line_id) first.
    """
    per_id = corpus_lines(spark, tables_dir).groupBy("file_name", "line_id").agg(
        F.count(F.lit(1)).alias("copies")
    )
    report = per_id.groupBy("file_name").agg(
        F.sum("copies").cast("long").alias("deliveries"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("copies") > 1, 1)).alias("repeated_ids"),
    )
    return report.select(
        "file_name",
        "deliveries",
        "lines",
        (F.col("deliveries") - F.col("lines")).alias("redelivered"),
        "repeated_ids",
    )


def late_lines(spark: SparkSession, tables_dir: str, allowed_seconds: int = 3600) -> DataFrame:
    """Per file: ``file_name, lines, late, max_delay_seconds`` (late: delay above the limit)."""
    lines = _lines(spark, tables_dir, "file_name", "written_at", "arrived_at")
    delay = F.unix_micros("arrived_at") - F.unix_micros("written_at")
    per_line = lines.select("file_name", delay.alias("delay"))
    agg = per_line.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("delay") > allowed_seconds * 1_000_000, 1)).alias("late"),
        F.max("delay").alias("max_delay"),
    )
    return agg.select(
        "file_name",
        "lines",
        "late",
        F.floor(F.col("max_delay") / F.lit(1_000_000)).cast("long").alias("max_delay_seconds"),
    )


# ----------------------------------------------------------------------------- reference SQL
#
# DuckDB statements over the stored tables (registered as views under their names) that
# state what the jobs above return.  The tests compare each job with its statement.
# DuckDB's lower() differs from the full Unicode mapping in two places, so the statements
# map a capital dotted I and a word-final capital sigma first.

_CONTROL_SQL = "||".join(f"chr({i})" for i in range(0x21))
_PUNCT_SQL = "'[_|$#<>^=\\[\\]*/\\\\,;.\\-:()?!\"%'']'"
_LOWER_SQL = (
    "lower(regexp_replace(replace({t}, 'İ', 'i' || chr(775)), "
    "'(\\p{{L}})Σ([^\\p{{L}}]|$)', '\\1ς\\2', 'g'))"
)


def _words_sql(keep: str = "", normalized: bool = True, source: str = "lines") -> str:
    lowered = _LOWER_SQL.format(t="text")
    prepared = f"regexp_replace({lowered}, {_PUNCT_SQL}, ' ', 'g')" if normalized else lowered
    sep = ", " if keep else ""
    return (
        f"words AS (SELECT {keep}{sep}trim(piece, {_CONTROL_SQL}) AS word FROM ("
        f"SELECT {keep}{sep}unnest(regexp_extract_all({prepared}, '[^ \\t\\n\\r\\f]+')) AS piece "
        f"FROM {source}))"
    )


def _top_sql(counts: str, n: int, by: str = "") -> str:
    part = f"PARTITION BY {by} " if by else ""
    sel = f"{by}, " if by else ""
    return (
        f"SELECT {sel}CAST(row_number() OVER ({part}ORDER BY cnt DESC) AS INTEGER) AS rank, word, cnt "
        f"FROM (SELECT {sel}cnt, max(word) AS word FROM {counts} GROUP BY {sel}cnt) "
        f"QUALIFY rank <= {n}"
    )


WORD_COUNT_SQL = (
    "WITH lines AS (SELECT DISTINCT line_id, text FROM corpus_lines), "
    + _words_sql()
    + " SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM words GROUP BY word"
)

WORD_COUNT_RAW_SQL = (
    "WITH lines AS (SELECT DISTINCT line_id, text FROM corpus_lines), "
    + _words_sql(normalized=False)
    + " SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM words GROUP BY word"
)

SORTED_VOCABULARY_SQL = (
    f"SELECT word, cnt, CAST(row_number() OVER (ORDER BY word) AS BIGINT) AS pos "
    f"FROM ({WORD_COUNT_SQL}) ORDER BY pos"
)

TOP_WORDS_SQL = f"WITH counts AS ({WORD_COUNT_SQL}) " + _top_sql("counts", 20)

TOP_WORDS_ROWS_SQL = (
    f"SELECT CAST(row_number() OVER (ORDER BY cnt DESC, word) AS INTEGER) AS rank, word, cnt "
    f"FROM ({WORD_COUNT_SQL}) QUALIFY rank <= 20"
)

COUNTED_LINES_SQL = "SELECT word || chr(9) || CAST(cnt AS VARCHAR) AS line FROM (" + WORD_COUNT_SQL + ")"

WORD_COUNT_BY_FILE_SQL = (
    "WITH lines AS (SELECT DISTINCT line_id, file_name, text FROM corpus_lines), "
    + _words_sql("file_name")
    + " SELECT file_name, word, CAST(count(*) AS BIGINT) AS cnt FROM words GROUP BY file_name, word"
)

TOP_WORDS_BY_FILE_SQL = f"WITH counts AS ({WORD_COUNT_BY_FILE_SQL}) " + _top_sql("counts", 5, "file_name")

TOP_WORDS_BY_LANG_SQL = (
    "WITH lines AS (SELECT DISTINCT line_id, lang, text FROM corpus_lines), "
    + _words_sql("lang")
    + ", counts AS (SELECT lang, word, CAST(count(*) AS BIGINT) AS cnt FROM words GROUP BY lang, word) "
    + _top_sql("counts", 20, "lang")
)

DAILY_TOP_WORDS_SQL = (
    "WITH lines AS (SELECT DISTINCT line_id, text, "
    "CAST(to_timestamp(floor(epoch_us(written_at) / 86400000000) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day "
    "FROM corpus_lines), "
    + _words_sql("day")
    + ", counts AS (SELECT day, word, CAST(count(*) AS BIGINT) AS cnt FROM words GROUP BY day, word) "
    + _top_sql("counts", 20, "day")
)

WORD_FILE_FREQUENCY_SQL = (
    f"SELECT word, CAST(sum(cnt) AS BIGINT) AS cnt, CAST(count(*) AS BIGINT) AS files "
    f"FROM ({WORD_COUNT_BY_FILE_SQL}) GROUP BY word"
)

LANGUAGE_PROFILE_SQL = (
    "WITH lines AS (SELECT DISTINCT line_id, lang, text FROM corpus_lines), "
    + _words_sql("lang")
    + ", counts AS (SELECT lang, word, count(*) AS cnt FROM words GROUP BY lang, word), "
    "stats AS (SELECT lang, sum(cnt) AS tokens, count(*) AS words, "
    "count(*) FILTER (WHERE cnt = 1) AS singletons FROM counts GROUP BY lang), "
    "per_lang AS (SELECT lang, count(*) AS lines FROM lines GROUP BY lang) "
    "SELECT p.lang, CAST(p.lines AS BIGINT) AS lines, CAST(coalesce(s.tokens, 0) AS BIGINT) AS tokens, "
    "CAST(coalesce(s.words, 0) AS BIGINT) AS words, CAST(coalesce(s.singletons, 0) AS BIGINT) AS singletons "
    "FROM per_lang p LEFT JOIN stats s ON p.lang IS NOT DISTINCT FROM s.lang"
)

FILE_TOTALS_SQL = (
    "WITH lines AS (SELECT DISTINCT line_id, file_name, text, written_at FROM corpus_lines), "
    + _words_sql("line_id, file_name")
    + ", per_line AS (SELECT l.line_id, l.file_name, l.written_at, count(w.word) AS n "
    "FROM lines l LEFT JOIN words w ON l.line_id = w.line_id GROUP BY ALL), "
    "totals AS (SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE n = 0) AS wordless_lines, "
    "sum(n) AS tokens, min(written_at) AS first_written, max(written_at) AS last_written "
    "FROM per_line GROUP BY file_name), "
    "vocab AS (SELECT file_name, count(DISTINCT word) AS words FROM words GROUP BY file_name) "
    "SELECT t.file_name, CAST(lines AS BIGINT) AS lines, CAST(wordless_lines AS BIGINT) AS wordless_lines, "
    "CAST(tokens AS BIGINT) AS tokens, CAST(coalesce(words, 0) AS BIGINT) AS words, first_written, last_written "
    "FROM totals t LEFT JOIN vocab v ON t.file_name = v.file_name"
)

FREQUENT_WORDS_SQL = (
    f"WITH counts AS ({WORD_COUNT_SQL}) SELECT word, cnt AS cnt_est FROM counts "
    f"WHERE cnt >= 0.001 * (SELECT sum(cnt) FROM counts)"
)

REDELIVERY_SQL = (
    "WITH per_id AS (SELECT file_name, line_id, count(*) AS copies FROM corpus_lines GROUP BY ALL) "
    "SELECT file_name, CAST(sum(copies) AS BIGINT) AS deliveries, CAST(count(*) AS BIGINT) AS lines, "
    "CAST(sum(copies) - count(*) AS BIGINT) AS redelivered, "
    "CAST(count(*) FILTER (WHERE copies > 1) AS BIGINT) AS repeated_ids FROM per_id GROUP BY file_name"
)

LATE_LINES_SQL = (
    "WITH lines AS (SELECT DISTINCT line_id, file_name, epoch_us(arrived_at) - epoch_us(written_at) AS delay "
    "FROM corpus_lines) SELECT file_name, CAST(count(*) AS BIGINT) AS lines, "
    "CAST(count(*) FILTER (WHERE delay > 3600000000) AS BIGINT) AS late, "
    "CAST(floor(max(delay) / 1000000) AS BIGINT) AS max_delay_seconds FROM lines GROUP BY file_name"
)

PLAIN_LINES_SQL = (
    "SELECT DISTINCT line_id, file_name, line_no, "
    "CASE WHEN suffix(text, chr(13)) THEN text[1:length(text) - 1] ELSE text END AS line FROM corpus_lines"
)

NORMALIZED_LINES_SQL = (
    "SELECT DISTINCT line_id, regexp_replace("
    + _LOWER_SQL.format(t="text")
    + f", {_PUNCT_SQL}, ' ', 'g') AS text FROM corpus_lines"
)

HOURLY_WORD_COUNT_SQL = (
    "WITH lines AS (SELECT DISTINCT line_id, text, "
    "to_timestamp(floor(epoch_us(written_at) / 3600000000) * 3600) AS window_start FROM corpus_lines), "
    + _words_sql("window_start")
    + " SELECT window_start, word, CAST(count(*) AS BIGINT) AS cnt FROM words GROUP BY window_start, word"
)

TOKENS_SQL = (
    "WITH lines AS (SELECT DISTINCT line_id, text FROM corpus_lines), "
    "pieces AS (SELECT line_id, regexp_extract_all(regexp_replace("
    + _LOWER_SQL.format(t="text")
    + f", {_PUNCT_SQL}, ' ', 'g'), '[^ \\t\\n\\r\\f]+') AS p FROM lines) "
    f"SELECT line_id, CAST(generate_subscripts(p, 1) AS INTEGER) AS token_no, trim(unnest(p), {_CONTROL_SQL}) AS word "
    "FROM pieces"
)

STORED_LINES_SQL = "SELECT DISTINCT * FROM corpus_lines"
