"""Exact deduplication with an extendible-hash index on shared files.

Texts are addressed by a 64-bit hash.  A directory maps the leading bits of an address to one of
the index's buckets, each of which owns a range of addresses.  While a bucket holds too many texts,
the directory doubles: it tells texts apart by one more bit, and that bucket is split in two.  Rows
are sent to their bucket, where texts of one hash are chained and told apart by their bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmeans.session import new_output_dir, stored

# Leading bits that a new directory looks at.
FIRST_DEPTH = 4
# Buckets aimed at where a corpus would need more: the directory goes to every task.
MOST_BUCKETS = 1 << 16


class Index(NamedTuple):
    """``entries``: ``bucket, key, text_sha256, keep_id, group_size``; ``directory``: ``cell, bucket, slices``."""

    entries: DataFrame
    directory: DataFrame
    depth: int


def _cell(key: Column, depth: int) -> Column:
    # Hashed once more, so that keys which lie close together part early.  The constant makes
    # this hash differ from the one by which Spark estimates the number of different keys.
    return F.shiftrightunsigned(F.xxhash64(F.lit("cell"), key), 64 - depth)


def split_buckets(cells: Sequence[int], bucket_entries: int) -> list[int]:
    """The bucket of each directory cell, given the number of entries in each cell.

    Buckets are numbered in hash order.  ``len(cells)`` is a power of two.  Starting with
    one bucket for all, every bucket over ``bucket_entries`` is halved until it fits or
    covers a single cell.
    """
    bucket_of, pending, number = [0] * len(cells), [(0, len(cells))], 0
    while pending:
        start, end = pending.pop()
        if end - start > 1 and sum(cells[start:end]) > bucket_entries:
            middle = (start + end) // 2
            pending += [(middle, end), (start, middle)]
            continue
        bucket_of[start:end] = [number] * (end - start)
        number += 1
    return bucket_of


def build_directory(keys: DataFrame, bucket_entries: int) -> tuple[DataFrame, int]:
    """The directory for the ``key`` of every row, and how many leading bits it looks at.

    It doubles until no cell has more than ``bucket_entries`` different keys.  Neighbouring cells
    with few keys share a bucket.  ``slices`` tells over how many tasks a bucket's rows should be
    spread: more than one where copies make up most of them.
    """
    depth = FIRST_DEPTH
    while True:
        found = keys.groupBy(_cell(F.col("key"), depth).alias("cell")).agg(
            F.approx_count_distinct("key").alias("entries"), F.count(F.lit(1)).alias("rows")
        )
        entries, rows = [0] * (1 << depth), [0] * (1 << depth)
        for r in found.collect():
            entries[r["cell"]], rows[r["cell"]] = r["entries"], r["rows"]
        bucket_entries = max(bucket_entries, sum(entries) // MOST_BUCKETS)
        if max(entries) <= bucket_entries:
            break
        # As many doublings as the fullest cell needs at least.
        depth += (max(entries) // bucket_entries).bit_length()
    buckets = split_buckets(entries, bucket_entries)
    held = [0] * (buckets[-1] + 1)
    for bucket, n in zip(buckets, rows):
        held[bucket] += n
    cells = [(cell, bucket, 1 + held[bucket] // (4 * bucket_entries)) for cell, bucket in enumerate(buckets)]
    return keys.sparkSession.createDataFrame(cells, "cell long, bucket int, slices int"), depth


def build_index(
    docs: DataFrame,
    bucket_entries: int = 10_000,
    key: Callable[[Column], Column] = F.xxhash64,
) -> Index:
    """The index over the texts of ``docs`` (``doc_id, text``), one entry per distinct text.

    Entries hold the largest doc_id with the text (``keep_id``) and the number of rows with it.
    They lie in the shared storage, the buckets of a file in order and sorted by key, so that a
    reader of few buckets skips the rest.  Null text counts as empty.

    A bucket's copies are collapsed where they are read, before they are sent, so a text that fills
    a third of all rows costs one row per task.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    keys = stored(docs.select(key(text).cast("long").alias("key")), "text-addresses")
    directory, depth = build_directory(keys, bucket_entries)
    rows = docs.select("doc_id", text.alias("text"), key(text).cast("long").alias("key"))
    chains = (
        rows.withColumn("cell", _cell(F.col("key"), depth))
        .join(F.broadcast(directory), "cell")
        .groupBy("bucket", "key", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .select("bucket", "key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    path = new_output_dir(spark, "text-index")
    chains.repartition("bucket").sortWithinPartitions("bucket", "key", "text_sha256").write.parquet(path)
    return Index(spark.read.schema(chains.schema).parquet(path), directory, depth)


def duplicate_groups(docs: DataFrame, index: Index, key: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Each row is looked up in its bucket by hash and, along the chain, by SHA-256.  ``kept``
    marks the rows with the largest doc_id of their text; if such a row is itself repeated,
    all its repetitions are marked.  A null doc_id is kept only where no other row has the
    text.  No text is shuffled here.  Buckets with many copies are looked up in several slices,
    each with all of the bucket's entries.
    """
    text = F.coalesce("text", F.lit(""))
    addressed = docs.select("doc_id", key(text).cast("long").alias("key"), F.sha2(text, 256).alias("text_sha256"))
    routed = (
        addressed.withColumn("cell", _cell(F.col("key"), index.depth))
        .join(F.broadcast(index.directory), "cell")
        .withColumn("slice", F.pmod(F.xxhash64("doc_id"), "slices").cast("int"))
        .drop("cell", "slices")
    )
    slices = index.directory.select("bucket", "slices").distinct()
    entries = index.entries.join(F.broadcast(slices), "bucket").withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
    return routed.join(entries, ["bucket", "slice", "key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_duplicates(docs: DataFrame, index: Index) -> DataFrame:
    """The rows of ``docs`` whose doc_id stays for their text, one row for each text.

    Columns are those of ``docs``, whatever their names: each row travels as one value.
    """
    text = F.coalesce("text", F.lit(""))
    keys = [F.xxhash64(text).alias("key"), F.sha2(text, 256).alias("sha"), F.coalesce("doc_id", F.lit(-1)).alias("id")]
    kept = index.entries.select("key", F.col("text_sha256").alias("sha"), F.coalesce("keep_id", F.lit(-1)).alias("id"))
    names = ["key", "sha", "id"]
    return docs.select(F.struct("*").alias("row"), *keys).join(kept, names, "left_semi").dropDuplicates(names).select("row.*")
