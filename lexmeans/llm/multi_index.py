"""Nearest neighbours by largest inner product with an inverted multi-index.

Both halves of every vector are quantised on their own, so two small codebooks span a fine
grid of cells.  A query scores its halves against the codebooks and walks through the pairs of
centroids by the sum of both, best first, with a heap, until the cells hold enough vectors;
these are ranked again by the exact inner product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexmeans.session import stored


# Distinct vectors ranked by one task, and queries it holds at once.
BLOCK_VECTORS = 20_000
BLOCK_QUERIES = 5_000


class Codebooks(NamedTuple):
    halves: tuple[np.ndarray, np.ndarray]
    cut: int

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """The number of the cell of each vector."""
        sides = vectors[:, : self.cut], vectors[:, self.cut :]
        a, b = (np.argmax(x @ c.T - 0.5 * (c**2).sum(1), axis=1) for x, c in zip(sides, self.halves))
        return a * len(self.halves[1]) + b


def usable_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id, embedding`` of the rows that can be compared.

    Null ids, null and zero vectors, vectors with null or non-finite components, and vectors
    of another length than most take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    sound = rows.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists("embedding", lambda x: x != 0)
    )
    common = sound.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return sound.where(F.size("embedding") == (common["n"] if common else 0))


def train_codebooks(vectors: DataFrame, centroids: int = 64, most: int = 20_000, rounds: int = 12) -> Codebooks:
    """Clusters the halves of at most ``most`` vectors, chosen by a hash of their values."""
    sample = vectors.select("embedding").orderBy(F.xxhash64("embedding")).limit(most).toPandas()["embedding"]
    x = np.array(sample.tolist(), np.float64).reshape(len(sample), -1)
    random, cut, halves = np.random.default_rng(0), x.shape[1] // 2, []
    for side in (x[:, :cut], x[:, cut:]):
        centres = side[random.permutation(len(side))[: min(centroids, max(1, len(side) // 4))]].copy()
        for _ in range(rounds):
            nearest = np.argmax(side @ centres.T - 0.5 * (centres**2).sum(1), axis=1)
            for k in np.unique(nearest):
                centres[k] = side[nearest == k].mean(0)
        halves.append(centres)
    return Codebooks((halves[0], halves[1]), cut)


def walk_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> list[int]:
    """Cells in order of ``first[i] + second[j]``, largest first, until they hold ``wanted`` vectors."""
    a, b = np.argsort(-first), np.argsort(-second)
    x, y = first[a].tolist(), second[b].tolist()
    numbers, held = (a[:, None] * len(b) + b[None]).tolist(), sizes.tolist()
    heap, reached, cells = [(-x[0] - y[0], 0, 0)], 0, []
    while heap and reached < wanted:
        _, i, j = heapq.heappop(heap)
        cell = numbers[i][j]
        if held[cell]:
            cells.append(cell)
            reached += held[cell]
        # Each pair has one predecessor: along the row, or down the first column.
        if j + 1 < len(y):
            heapq.heappush(heap, (-x[i] - y[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(x):
            heapq.heappush(heap, (-x[i + 1] - y[0], i + 1, 0))
    return cells


def _inner_products(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Summed component by component, so equal vectors have equal scores wherever they lie."""
    total = np.zeros(len(vectors))
    for d in range(len(query)):
        total += query[d] * vectors[:, d]
    return total


def nearest_neighbours(
    rows: DataFrame, every: int = 20, k: int = 20, share: float = 0.55, least: int = 5_000, centroids: int = 64
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` nearest rows of every row with vec_id divisible by ``every``.

    All rows are indexed.  A query visits cells until they hold ``share`` of all vectors, and
    at least ``least``.  Rows with equal vectors are searched as one, keeping the ``k + 1``
    smallest vec_ids, beyond which no row can be among the nearest; ties go to the smaller
    vec_id.  Index and queries are dealt in blocks, so no task holds more than a block of each.
    """
    spark = rows.sparkSession
    kinds = "query_id long, rank int, vec_id long, score double"
    usable = stored(usable_vectors(rows).withColumn("vector_id", F.xxhash64("embedding")), "usable-vectors")
    smallest = Window.partitionBy("vector_id").orderBy("vec_id")
    members = stored(
        usable.select("vector_id", "vec_id", "embedding").withColumn("_n", F.row_number().over(smallest)).where(F.col("_n") <= k + 1),
        "smallest-ids",
    )
    # Of vectors with one score, those with the smallest vec_ids come first.
    vectors = members.where("_n = 1").select("vector_id", "embedding", F.col("vec_id").alias("first_id"))
    count = vectors.count()
    if not count:
        return spark.createDataFrame([], kinds)
    books = train_codebooks(vectors, centroids)
    cells = len(books.halves[0]) * len(books.halves[1])
    sent = spark.sparkContext.broadcast(books)

    @F.pandas_udf("int")
    def cell_of(embeddings: pd.Series) -> pd.Series:
        return pd.Series(sent.value.cells(np.array(embeddings.tolist(), np.float64)).astype(np.int32))

    blocks = -(-count // BLOCK_VECTORS)
    index = stored(
        vectors.withColumns({"cell": cell_of("embedding"), "block": F.pmod("vector_id", F.lit(blocks)).cast("int")}), "multi-index"
    )
    sizes = np.zeros(cells, np.int64)
    for row in index.groupBy("cell").count().collect():
        sizes[row["cell"]] = row["count"]
    sizes_sent = spark.sparkContext.broadcast(sizes)

    @F.pandas_udf("array<int>")
    def visited(embeddings: pd.Series) -> pd.Series:
        (first, second), cut = sent.value
        wanted = max(least, share * count)
        return pd.Series(
            [walk_cells(first @ q[:cut], second @ q[cut:], sizes_sent.value, wanted) for q in np.array(embeddings.tolist(), np.float64)]
        )

    asked = usable.where(F.col("vec_id") % every == 0).select("vec_id", "vector_id")
    queries = vectors.join(asked.select("vector_id").distinct(), "vector_id")
    groups = -(-queries.count() // BLOCK_QUERIES) or 1
    routed = (
        queries.withColumn("cells", visited("embedding"))
        .withColumn("queries", F.pmod(F.xxhash64("vector_id"), F.lit(groups)).cast("int"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    )
    dealt = index.withColumn("queries", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

    def rank(key: tuple, own: pa.Table, asking: pa.Table) -> pa.Table:
        own, asking = own.to_pandas(), asking.to_pandas()
        out: list[tuple[np.ndarray, ...]] = []
        if len(own) and len(asking):
            x, cell, names = np.array(own["embedding"].tolist(), np.float64), own["cell"].to_numpy(), own["vector_id"].to_numpy()
            first, lengths = own["first_id"].to_numpy(), np.linalg.norm(x, axis=1)
            for name, q, seen in zip(asking["vector_id"], asking["embedding"], asking["cells"]):
                open_cells = np.zeros(cells, bool)
                open_cells[seen] = True
                near = np.flatnonzero(open_cells[cell])
                q = q.astype(np.float64)
                rough = x[near] @ q
                if len(near) > k + 1:
                    # Sums in another order differ in their last digits; whatever may tie stays.
                    slack = 1e-12 * np.linalg.norm(q) * lengths[near].max()
                    near = near[rough >= np.partition(rough, -k - 1)[-k - 1] - slack]
                score = _inner_products(q, x[near])
                best = np.lexsort((first[near], -score))[: k + 1]
                near = near[best]
                out.append((np.full(len(near), name), names[near], first[near], score[best]))
        columns = [np.concatenate(c) for c in zip(*out)] or [[], [], [], []]
        return pa.table([pa.array(c, t) for c, t in zip(columns, [pa.int64()] * 3 + [pa.float64()])], ["query", "vector_id", "first_id", "score"])

    found = (
        dealt.groupBy("block", "queries").cogroup(routed.groupBy("block", "queries")).applyInArrow(rank, "query long, vector_id long, first_id long, score double")
    )
    best = Window.partitionBy("query").orderBy(F.desc("score"), "first_id")
    nearest = found.withColumn("_n", F.row_number().over(best)).where(F.col("_n") <= k + 1).drop("_n", "first_id")
    by_row = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    # One more than asked for: a query finds itself.
    rows_found = (
        nearest.join(members.select("vector_id", "vec_id"), "vector_id")
        .withColumn("_n", F.row_number().over(by_row))
        .where(F.col("_n") <= k + 1)
        .select("query", "vec_id", "score")
    )
    answers = asked.select(F.col("vec_id").alias("query_id"), F.col("vector_id").alias("query")).distinct().join(rows_found, "query")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        answers.where("vec_id != query_id")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
