"""Ranking word counts.

The classic "top n" of a count table keeps the n highest *distinct* counts and reports
one word per count: the greatest word in UTF-8 byte order.  Other words that share the
count are left out.  ``ties='rows'`` gives the plain ranking instead (count descending,
then word ascending, every word eligible).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _candidates(counts: DataFrame, by: Sequence[str], ties: str) -> DataFrame:
    if ties == "collapse":
        # One row per distinct count; Spark compares strings by their UTF-8 bytes.
        return counts.groupBy(*by, "cnt").agg(F.max("word").alias("word"))
    if ties == "rows":
        return counts.select(*by, "word", "cnt")
    raise ValueError(f"ties must be 'collapse' or 'rows', not {ties!r}")


def top_counts(
    counts: DataFrame, n: int = 20, by: Sequence[str] = (), ties: str = "collapse"
) -> DataFrame:
    """The ``n`` highest counts per ``by`` group: ``by + (rank, word, cnt)``.

    Without groups the plan is a bounded top-k (``TakeOrderedAndProject``): each task keeps
    n rows.  With groups, a ``row_number`` filter lets Spark cut every group to n rows
    before the shuffle (``WindowGroupLimit``), so a very large group costs no more than n
    rows per task.
    """
    by = list(by)
    cands = _candidates(counts, by, ties)
    order = [F.desc("cnt"), F.asc("word")]
    if by:
        w = Window.partitionBy(*by).orderBy(*order)
        ranked = cands.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    else:
        top = cands.orderBy(*order).limit(n)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(*by, F.col("rank").cast("int"), "word", "cnt")


def merge_top_counts(
    candidates: DataFrame, n: int = 20, by: Sequence[str] = (), ties: str = "collapse"
) -> DataFrame:
    """Merge per-shard candidate lists: sum per word, then take the top ``n``.

    Equal to the top of the full counts when each word lives in one shard.
    """
    merged = candidates.groupBy(*by, "word").agg(F.sum("cnt").cast("long").alias("cnt"))
    return top_counts(merged, n, by, ties)


def sort_counts(counts: DataFrame, work_dir: str) -> DataFrame:
    """The vocabulary in UTF-8 byte order of ``word`` with its 1-based position ``pos``.

    Positions are computed without a single-partition window and without trusting any
    key distribution: the counts are range-partitioned by word (Spark samples the bounds,
    so partitions are balanced even when many words share a prefix) and sorted within
    each partition; ``monotonically_increasing_id`` then tags each row with its partition
    and its index inside it.  That numbered table is written to ``work_dir`` so the tags
    stay fixed, the per-partition sizes (one row per partition, a bounded broadcast)
    give each partition's offset, and ``pos`` is offset plus index.
    """
    spark = counts.sparkSession
    tagged = (
        counts.select("word", "cnt")
        .repartitionByRange("word")
        .sortWithinPartitions("word")
        .withColumn("_tag", F.monotonically_increasing_id())
    )
    tagged.write.mode("errorifexists").parquet(work_dir)
    numbered = spark.read.parquet(work_dir).withColumn("_part", F.shiftrightunsigned("_tag", 33))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset")
    )
    index = F.col("_tag") - F.shiftleft(F.col("_part"), 33)
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .select("word", "cnt", (F.col("_offset") + index + 1).cast("long").alias("pos"))
        .orderBy("pos")
    )


def top_words(df: DataFrame, text: str = "text", n: int = 20, ties: str = "collapse") -> DataFrame:
    """Text column to its top ``n`` words in one lazy plan: ``rank, word, cnt``."""
    from lexmeans.operators.words import word_count

    return top_counts(word_count(df, text), n, ties=ties)
