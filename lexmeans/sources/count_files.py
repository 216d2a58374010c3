"""``word<TAB>count`` text: parsing saved count lines and writing count files.

A count line parses when, after one trailing CR is dropped, it has a tab and its second
tab-separated field is an optional sign followed by ASCII digits within the signed
64-bit range.  The first field is the word exactly as written; further fields are
ignored.  Everything else is set aside with a reason:

* ``no_tab``     the line has no tab (empty and blank lines included);
* ``bad_count``  the second field is empty, decimal, has spaces or letters, or overflows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmeans.functions.text import strip_trailing_cr

# A count is an optional sign and ASCII digits, nothing else (no spaces, no fraction).
COUNT_PATTERN = r"^[+-]?[0-9]+\z"


def parse_count_line(line: Column | str) -> Column:
    """A struct ``(word, cnt, reason)``; ``reason`` is null exactly when the line parses."""
    text = strip_trailing_cr(line)
    fields = F.split(text, "\t", -1)
    raw = F.get(fields, 1)
    cnt = F.when(raw.rlike(COUNT_PATTERN), raw.try_cast("bigint"))
    reason = (
        F.when(F.instr(text, "\t") == 0, F.lit("no_tab"))
        .when(cnt.isNull(), F.lit("bad_count"))
    )
    return F.struct(
        F.get(fields, 0).alias("word"), cnt.alias("cnt"), reason.alias("reason")
    )


def parse_counts(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """All rows with ``keep + (word, cnt, reason)``."""
    parsed = df.select(*keep, line, parse_count_line(line).alias("p"))
    return parsed.select(*keep, line, "p.word", "p.cnt", "p.reason")


def good_counts(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Only the lines that parse: ``keep + (word, cnt)``."""
    parsed = parse_counts(df, line, keep)
    return parsed.where(F.col("reason").isNull()).select(*keep, "word", "cnt")


def bad_counts(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Only the lines that do not parse: ``keep + (line, reason)``, line as stored."""
    parsed = parse_counts(df, line, keep)
    return parsed.where(F.col("reason").isNotNull()).select(*keep, line, "reason")


def count_line(word: str = "word", cnt: str = "cnt") -> Column:
    """The text line ``word<TAB>cnt`` (no quoting or escaping)."""
    return F.concat(F.col(word), F.lit("\t"), F.col(cnt).cast("string")).alias("value")


def write_counts(
    counts: DataFrame,
    path: str,
    *,
    sort_by_word: bool = False,
    ascending_count: bool = False,
    num_files: int | None = None,
) -> str:
    """Write ``word<TAB>cnt`` part files into a new folder; fail if the folder exists.

    ``sort_by_word`` range-partitions by word so that reading the part files in name
    order gives UTF-8 byte order.  ``ascending_count`` writes one file in ascending count
    order (for short top lists only: it brings the rows into one task).
    """
    df = counts
    if sort_by_word:
        df = df.orderBy("word")
    elif ascending_count:
        df = df.coalesce(1).sortWithinPartitions("cnt", "word")
    elif num_files is not None:
        df = df.coalesce(num_files)
    df.select(count_line()).write.mode("errorifexists").text(path)
    return path
