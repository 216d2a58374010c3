"""Where the corpus's words stand: phrases, keywords of files and a search index.

Every job counts each ``line_id`` once and splits text into words as described in
:mod:`lexmeans.functions.text`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexmeans.functions.text import pieces, strip_piece
from lexmeans.operators.passages import longest_shared_passages
from lexmeans.operators.phrases import find_phrases, write_phrase_index
from lexmeans.operators.spelling import one_edit_apart
from lexmeans.operators.text_clusters import cluster_texts
from lexmeans.operators.words import tokenize
from lexmeans.plans.corpus import TOKENS_SQL, WORD_COUNT_BY_FILE_SQL, WORD_COUNT_SQL, corpus_word_counts, word_count_by_file
from lexmeans.session import new_output_dir, stored
from lexmeans.sources.corpus import corpus_lines, distinct_lines, neighbouring_lines, part_count


def word_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each word is followed by each other word: ``word, next_word, cnt, share``.

    Pairs are formed inside a line, without a shuffle, and counted map-side first.
    ``share`` is the pair's part of all pairs with the same first word.  The totals per first
    word are joined rather than computed in a window, so a very frequent first word can
    be split over tasks.
    """
    lines = distinct_lines(corpus_lines(spark, tables_dir), "text")
    # The explode of one array keeps the split from being computed for each use below.
    words = lines.select(F.explode(F.array(F.transform(pieces("text"), strip_piece))).alias("word"))
    following = words.withColumn("next_word", F.slice("word", 2, F.greatest(F.size("word"), F.lit(0))))
    pairs = following.select(F.inline(F.arrays_zip("word", "next_word"))).where("next_word is not null")
    counts = pairs.groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("cnt"))
    totals = counts.groupBy("word").agg(F.sum("cnt").alias("total"))
    return counts.join(totals, "word").select("word", "next_word", "cnt", (F.col("cnt") / F.col("total")).alias("share"))


def file_keywords(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` words that set each file apart: ``file_name, rank, word, cnt, score``.

    The score is TF-IDF: occurrences in the file times ln(files / files with the word).
    Words found in every file are left out.
    """
    files = F.count(F.lit(1)).over(Window.partitionBy("word")).alias("files")
    # Stored, since the number of files must be known before the first word is scored.
    counts = stored(word_count_by_file(spark, tables_dir).select("file_name", "word", "cnt", files), "file-words")
    n_files = counts.agg(F.count_distinct("file_name")).scalar()
    scored = counts.withColumn("n_files", n_files).where("files < n_files").withColumn(
        "score", F.round(F.col("cnt") * F.ln(F.col("n_files") / F.col("files")), 6)
    )
    return scored.selectExpr(
        "file_name", "row_number() over (partition by file_name order by score desc, word) as rank", "word", "cnt", "score"
    ).where(F.col("rank") <= n)


def cluster_files_by_words(spark: SparkSession, tables_dir: str, clusters: int = 10, iterations: int = 10) -> DataFrame:
    """Files grouped by vocabulary: ``file_name, cluster_id, distance``; see :func:`cluster_texts`."""
    return cluster_texts(word_count_by_file(spark, tables_dir), clusters, iterations)


def word_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The search index: ``word, file_name, line_nos`` (ascending), written and read back.

    The index is range-partitioned and sorted by word, so a filter on ``word`` reads only the
    parts whose value range holds it (see :func:`find_word`).
    """
    path = out_dir or new_output_dir(spark, "word-index")
    lines = corpus_lines(spark, tables_dir)
    parts = part_count(lines)
    words = tokenize(neighbouring_lines(lines, parts, "line_no", "text"), "text", ["file_name", "chunk", "line_no"])
    # Chunks of a file have different line numbers, in their own order.
    per_chunk = words.groupBy("word", "file_name", "chunk").agg(F.array_sort(F.collect_set("line_no")).alias("line_nos"))
    # Stored, since range bounds are sampled from the rows before they are dealt.
    dealt = stored(per_chunk, "chunk-places").repartitionByRange(parts, "word", "file_name")
    in_order = F.array_sort(F.collect_list(F.struct("chunk", "line_nos")))["line_nos"]
    index = dealt.groupBy("word", "file_name").agg(F.flatten(in_order).alias("line_nos"))
    index.sortWithinPartitions("word", "file_name").write.parquet(path)
    return spark.read.schema(index.schema).parquet(path)


def find_word(spark: SparkSession, index_dir: str, word: str) -> DataFrame:
    """Files and lines of one word, from an index written by :func:`word_index`."""
    return spark.read.parquet(index_dir).where(F.col("word") == word)


def spelling_suggestions(spark: SparkSession, tables_dir: str, least_length: int = 4) -> DataFrame:
    """For words seen once, the most frequent word one edit away: ``word, suggestion, cnt``.

    Checks words of ``least_length`` or more characters; suggestions occur at least twice.  Ties
    go to the first word in byte order.
    """
    counts = stored(corpus_word_counts(spark, tables_dir), "word-counts")
    rare = counts.where((F.col("cnt") == 1) & (F.char_length("word") >= least_length))
    known = counts.where("cnt > 1").select(F.col("word").alias("other"), "cnt")
    found = one_edit_apart(rare, known).join(known, "other")
    best = found.groupBy("word").agg(F.min(F.struct(-F.col("cnt"), "other")).alias("best"))
    return best.select("word", F.col("best.other").alias("suggestion"), (-F.col("best")["col1"]).alias("cnt"))


PHRASES = ("Open Reading Terms", "Lantern Row Press", "chapter IV", "well-known")


def phrase_search(spark: SparkSession, tables_dir: str, phrases: Sequence[str] = PHRASES, index_dir: str | None = None) -> DataFrame:
    """Where the given phrases stand, across line breaks: ``phrase, file_name, word_no, line_no``.

    Writes the positional index first and answers from it; :func:`find_phrases` answers further
    searches from the same ``index_dir``.
    """
    path = index_dir or new_output_dir(spark, "phrase-index")
    lines = corpus_lines(spark, tables_dir)
    parts = part_count(lines)
    write_phrase_index(neighbouring_lines(lines, parts, "line_no", "text"), path, parts)
    return find_phrases(spark.read.parquet(path), phrases)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The longest passage of each file that also stands in another; see :func:`longest_shared_passages`."""
    return longest_shared_passages(distinct_lines(corpus_lines(spark, tables_dir), "file_name", "line_no", "text"))


# ----------------------------------------------------------------------------- reference SQL

WORD_PAIRS_SQL = f"""
WITH followed AS (
  SELECT word, lead(word) OVER (PARTITION BY line_id ORDER BY token_no) AS next_word FROM ({TOKENS_SQL})
), counted AS (
  SELECT word, next_word, count(*) AS cnt FROM followed WHERE next_word IS NOT NULL GROUP BY ALL
)
SELECT word, next_word, cnt, cnt / sum(cnt) OVER (PARTITION BY word) AS share FROM counted
"""

FILE_KEYWORDS_SQL = f"""
WITH counts AS ({WORD_COUNT_BY_FILE_SQL}),
spread AS (SELECT word, count(*) AS files FROM counts GROUP BY word),
scored AS (
  SELECT file_name, word, cnt, files,
         round(cnt * ln((SELECT count(DISTINCT file_name) FROM counts)::DOUBLE / files), 6) AS score
  FROM counts JOIN spread USING (word)
  WHERE files < (SELECT count(DISTINCT file_name) FROM counts)
)
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word)::INT AS rank, word, cnt, score
FROM scored QUALIFY rank <= 10
"""

WORD_INDEX_SQL = f"""
SELECT word, file_name, list_sort(list(DISTINCT line_no)) AS line_nos
FROM ({TOKENS_SQL}) JOIN (SELECT DISTINCT line_id, file_name, line_no FROM corpus_lines) USING (line_id)
GROUP BY word, file_name
"""


def _files_by_words_sql(iterations: int) -> str:
    """K-means on all pairs of files and centroids, with a row for every word of either."""
    steps = [
        f"""
WITH counts AS ({WORD_COUNT_BY_FILE_SQL}),
x AS MATERIALIZED (SELECT file_name, word, cnt / sum(cnt) OVER (PARTITION BY file_name) AS v FROM counts),
files AS MATERIALIZED (SELECT file_name, sum(cnt) AS total FROM counts GROUP BY file_name),
starts AS (SELECT file_name, row_number() OVER (ORDER BY total DESC, file_name)::INT AS c FROM files QUALIFY c <= 10),
c0 AS MATERIALIZED (SELECT c, word, v FROM x JOIN starts USING (file_name))"""
    ]
    for t in range(iterations + 1):
        steps.append(
            f"""
d{t} AS (
  SELECT file_name, c, sum((a - b) ** 2) AS d FROM (
    SELECT file_name, c, word, sum(a) AS a, sum(b) AS b FROM (
      SELECT file_name, c, word, v AS a, 0 AS b FROM x, (SELECT DISTINCT c FROM c{t})
      UNION ALL SELECT file_name, c, word, 0, v FROM c{t}, files
    ) GROUP BY ALL
  ) GROUP BY ALL
), a{t} AS MATERIALIZED (SELECT file_name, c, sqrt(d) AS d FROM d{t} QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY d, c) = 1),
c{t + 1} AS MATERIALIZED (
  SELECT c, word, sum(v) / any_value(n) AS v FROM x JOIN a{t} USING (file_name) JOIN (SELECT c, count(*) AS n FROM a{t} GROUP BY c) USING (c)
  GROUP BY c, word
)"""
        )
    return ",".join(steps) + f" SELECT file_name, c AS cluster_id, d AS distance FROM a{iterations}"


FILES_BY_WORDS_SQL = _files_by_words_sql(10)

SUGGESTIONS_SQL = f"""
WITH counts AS MATERIALIZED ({WORD_COUNT_SQL}),
shorter AS MATERIALIZED (
  SELECT word, cnt, i, word[1:i - 1] || word[i + 1:] AS rest FROM (SELECT *, unnest(range(1, length(word) + 1)) AS i FROM counts)
), pairs AS (
  SELECT a.word, b.word AS suggestion, b.cnt FROM shorter a JOIN counts b ON a.rest = b.word WHERE a.cnt = 1 AND b.cnt > 1
  UNION SELECT a.word, b.word, b.cnt FROM counts a JOIN shorter b ON a.word = b.rest WHERE a.cnt = 1 AND b.cnt > 1
  UNION SELECT a.word, b.word, b.cnt FROM shorter a JOIN shorter b USING (rest, i) WHERE a.cnt = 1 AND b.cnt > 1 AND a.word <> b.word
)
SELECT * FROM pairs WHERE length(word) >= 4 QUALIFY row_number() OVER (PARTITION BY word ORDER BY cnt DESC, suggestion) = 1
"""

PHRASE_PLACES_SQL = f"""
WITH placed AS (
  SELECT file_name, line_no, word, row_number() OVER (PARTITION BY file_name ORDER BY line_no, line_id, token_no) AS word_no
  FROM ({TOKENS_SQL}) JOIN (SELECT DISTINCT line_id, file_name, line_no FROM corpus_lines) USING (line_id)
), phrases AS (
  SELECT unnest(['Open Reading Terms', 'Lantern Row Press', 'chapter IV', 'well-known']) AS phrase,
         unnest([['open', 'reading', 'terms'], ['lantern', 'row', 'press'], ['chapter', 'iv'], ['well', 'known']]) AS words
), runs AS (
  SELECT file_name, line_no, word_no, list(word) OVER (PARTITION BY file_name ORDER BY word_no ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS words
  FROM placed
)
SELECT phrase, file_name, word_no, line_no FROM runs r JOIN phrases p ON r.words[1:len(p.words)] = p.words
"""

# Lengthens all shared runs word by word until no two files agree any more.
REPEATED_PASSAGES_SQL = f"""
WITH RECURSIVE placed AS MATERIALIZED (
  SELECT file_name, line_no, word, row_number() OVER (PARTITION BY file_name ORDER BY line_no, line_id, token_no) AS word_no
  FROM ({TOKENS_SQL}) JOIN (SELECT DISTINCT line_id, file_name, line_no FROM corpus_lines) USING (line_id)
  WHERE file_name IS NOT NULL
), runs AS (
  SELECT file_name, line_no, word_no, 1::BIGINT AS words, word AS passage FROM placed
  QUALIFY min(file_name) OVER (PARTITION BY word) < max(file_name) OVER (PARTITION BY word)
  UNION ALL
  SELECT * FROM (
    SELECT r.file_name, r.line_no, r.word_no, r.words + 1, r.passage || ' ' || p.word AS longer
    FROM runs r JOIN placed p ON p.file_name = r.file_name AND p.word_no = r.word_no + r.words
    QUALIFY min(r.file_name) OVER (PARTITION BY longer) < max(r.file_name) OVER (PARTITION BY longer)
  )
), spread AS (SELECT words, passage, count(DISTINCT file_name) AS files FROM runs GROUP BY ALL)
SELECT file_name, words, line_no, passage, files FROM runs JOIN spread USING (words, passage)
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY words DESC, word_no) = 1
"""
