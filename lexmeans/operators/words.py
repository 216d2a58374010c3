"""Tokenizing and counting words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmeans.functions.text import normalize, pieces, strip_piece


def normalize_text(df: DataFrame, text: str = "text") -> DataFrame:
    """Replace ``text`` by its lower-cased form with punctuation turned into spaces."""
    return df.withColumn(text, normalize(text))


def tokenize(
    df: DataFrame,
    text: str = "text",
    keep: Sequence[str] = (),
    *,
    positions: bool = False,
    normalized: bool = True,
) -> DataFrame:
    """One row per word occurrence: ``keep`` columns plus ``word``.

    With ``positions=True`` a 1-based ``token_no`` is added.  Null, empty and blank text
    give no rows.  The split runs inside the JVM (``regexp_extract_all`` + ``explode``);
    stripping happens after the explode so it stays in generated code.
    """
    keep = list(keep)
    if positions:
        exploded = df.select(*keep, F.posexplode(pieces(text, normalized)).alias("pos", "piece"))
        return exploded.select(
            *keep,
            (F.col("pos") + 1).cast("int").alias("token_no"),
            strip_piece("piece").alias("word"),
        )
    exploded = df.select(*keep, F.explode(pieces(text, normalized)).alias("piece"))
    return exploded.select(*keep, strip_piece("piece").alias("word"))


def count_words(tokens: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Occurrences per ``by`` group and word; partial counts are combined map-side."""
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("cnt"))


def word_count(
    df: DataFrame, text: str = "text", by: Sequence[str] = (), *, normalized: bool = True
) -> DataFrame:
    """Word counts of a text column, optionally per group: ``by + (word, cnt)``."""
    return count_words(tokenize(df, text, by, normalized=normalized), by)


def merge_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum partial counts per word (and group)."""
    return counts.groupBy(*by, "word").agg(F.sum("cnt").cast("long").alias("cnt"))


def word_count_raw(df: DataFrame, text: str = "text", by: Sequence[str] = ()) -> DataFrame:
    """Word counts of lower-cased text with punctuation kept (no punctuation replacement)."""
    return word_count(df, text, by, normalized=False)
