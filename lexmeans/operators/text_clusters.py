"""K-means on texts as vectors with one coordinate for each word.

Such vectors are nearly empty, so they stay rows of ``(file, word, share)``.  The squared distance
to a centroid is summed over the words that a file has; what its other words add is the centroid's
squared length less the part already met.  Squared weights are summed as whole numbers, so that
this difference is exact: a file that equals its centroid has distance 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmeans.session import BROADCAST_BYTE_LIMIT, stored

# A squared weight of 1 as a whole number; a centroid's squared weights sum to 1 at most.
_UNIT = 1 << 60
# Files that have a word are spread over one more part for every so many of them.
_FILES_A_PART = 100_000


def word_shares(counts: DataFrame, file: str = "file_name") -> DataFrame:
    """``(file, word, share, part, parts)``: each word's part of all word occurrences in its file.

    ``counts`` has ``file, word, cnt``.  ``part`` spreads the rows of a very frequent word.
    """
    totals = counts.groupBy(file).agg(F.sum("cnt").alias("total"))
    spread = counts.groupBy("word").agg((F.floor(F.count(F.lit(1)) / _FILES_A_PART) + 1).cast("int").alias("parts"))
    return (
        counts.join(totals, file)
        .join(spread, "word")
        .select(file, "word", (F.col("cnt") / F.col("total")).alias("share"), F.pmod(F.xxhash64(file), "parts").cast("int").alias("part"), "parts")
    )


def _weights(members: DataFrame, sizes: dict[int, int]) -> DataFrame:
    """``(word, parts)`` and a column for each centroid: the mean share of the word in its ``sizes`` files, or null.

    ``members`` has ``word, parts, share, cluster_id``.
    """
    means = (F.sum(F.when(F.col("cluster_id") == i, F.col("share"))) / n for i, n in sizes.items())
    return members.groupBy("word", "parts").agg(*(mean.alias(str(i)) for i, mean in zip(sizes, means)))


def _nearest(shares: DataFrame, centroids: DataFrame, ids: list[int], file: str) -> DataFrame:
    """``(file, cluster_id, distance)`` of the nearest centroid; ties go to the lowest id."""

    def squared(weight: Column) -> Column:
        return F.coalesce((weight * weight * _UNIT).cast("long"), F.lit(0))

    weights = stored(centroids, "weights")
    lengths, words = (lambda r: (r[:-1], r[-1]))(weights.agg(*(F.sum(squared(F.col(str(i)))) for i in ids), F.count(F.lit(1))).first())
    # A word and its weights take about 64 bytes and 8 for each centroid.
    if words * (64 + 8 * len(ids)) <= BROADCAST_BYTE_LIMIT:
        met = shares.join(F.broadcast(weights.drop("parts")), "word", "left")
    else:
        split = weights.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
        met = shares.join(split, ["word", "part"], "left")
    sums = []
    for i, length in zip(ids, lengths):
        weight = F.col(str(i))
        apart = F.col("share") - F.coalesce(weight, F.lit(0.0))
        sums.append((F.sum(apart * apart) + (F.lit(length or 0) - F.sum(squared(weight))) / _UNIT).alias(f"to_{i}"))
    found = F.array_min(F.array(*(F.struct(F.sqrt(F.col(f"to_{i}")).alias("distance"), F.lit(i).alias("cluster_id")) for i in ids)))
    nearest = met.groupBy(file).agg(*sums).select(file, found.alias("found"))
    return nearest.select(file, "found.cluster_id", "found.distance")


def cluster_texts(counts: DataFrame, starts: int = 10, iterations: int = 10, file: str = "file_name") -> DataFrame:
    """The nearest final centroid of every file: ``(file, cluster_id, distance)``.

    ``counts`` has ``file, word, cnt``.  The ``starts`` files with the most word occurrences are
    the first centroids, numbered from 1, ties in the order of file names.  In each of the
    ``iterations``, files go to the nearest centroid by Euclidean distance, ties to the lowest
    number, and centroids become the mean of their files; those without files are dropped.
    Iterations end early once no file moves, which gives the same result.
    """
    counts = stored(counts, "word-counts")
    shares = stored(word_shares(counts, file), "word-shares")
    largest = counts.groupBy(file).agg(F.sum("cnt").alias("total")).orderBy(F.desc("total"), file).limit(starts).collect()
    if not largest:
        return shares.select(file, F.lit(None).cast("int").alias("cluster_id"), "share").toDF(file, "cluster_id", "distance")
    names = F.array(*(F.lit(r[0]) for r in largest))
    first = shares.withColumn("cluster_id", F.array_position(names, F.col(file)).cast("int")).where("cluster_id > 0")
    ids = list(range(1, len(largest) + 1))
    centroids = _weights(first, dict.fromkeys(ids, 1))
    before = None
    for _ in range(iterations):
        assigned = stored(_nearest(shares, centroids, ids, file), "assigned")
        if before is not None and assigned.join(before, [file, "cluster_id"], "left_anti").isEmpty():
            return assigned
        sizes = dict(sorted((r[0], r[1]) for r in assigned.groupBy("cluster_id").count().collect()))
        ids = list(sizes)
        centroids = _weights(shares.join(assigned.select(file, "cluster_id"), file), sizes)
        before = assigned
    return _nearest(shares, centroids, ids, file)
