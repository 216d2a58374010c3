"""Jobs over the shared ``documents`` collection: every row counts, whole text included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexmeans.operators.ranking import top_counts
from lexmeans.operators.words import word_count
from lexmeans.plans.corpus import _top_sql, _words_sql
from lexmeans.session import read_table, spread


def _documents(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "documents").select(*columns))


def document_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every normalized word over all documents: ``word, cnt``."""
    return word_count(_documents(spark, tables_dir, "text"), "text")


def document_top_words(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` highest distinct word counts, one word each: ``rank, word, cnt``."""
    return top_counts(document_word_count(spark, tables_dir), n)


def document_top_words_by_lang(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """Per document language (null is its own group): ``lang, rank, word, cnt``."""
    counts = word_count(_documents(spark, tables_dir, "lang", "text"), "text", ["lang"])
    return top_counts(counts, n, ["lang"])


# ----------------------------------------------------------------------------- reference SQL

DOCUMENT_WORD_COUNT_SQL = (
    "WITH " + _words_sql(source="documents")
    + " SELECT word, CAST(count(*) AS BIGINT) AS cnt FROM words GROUP BY word"
)

DOCUMENT_TOP_WORDS_SQL = f"WITH counts AS ({DOCUMENT_WORD_COUNT_SQL}) " + _top_sql("counts", 20)

DOCUMENT_TOP_WORDS_BY_LANG_SQL = (
    "WITH " + _words_sql("lang", source="documents")
    + ", counts AS (SELECT lang, word, CAST(count(*) AS BIGINT) AS cnt FROM words GROUP BY lang, word) "
    + _top_sql("counts", 20, "lang")
)
