"""Jobs over the shared ``embeddings`` table: seeded k-means, label purity, label centroids.

Vectors are ``embedding`` read as doubles.  A row is valid when its vector is not null,
every element is finite and its length equals the expected length (the seeds' length
for clustering, the most common length for the label model).  Seeds are the valid rows
with ``vec_id`` 0 to 9, with ``cluster_id = vec_id + 1``.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexmeans.operators import clustering as K
from lexmeans.session import read_table, spread, stored

GROUP = "space"
SEED_IDS = range(10)


def _vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(vec_id, label, features)`` for rows whose vector is present and finite."""
    emb = spread(read_table(spark, tables_dir, "embeddings"))
    features = F.col("embedding").cast("array<double>")
    finite = F.forall(features, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(math.inf)))
    return emb.select("vec_id", "label", features.alias("features")).where(
        F.col("features").isNotNull() & finite
    ).withColumn(GROUP, F.lit(0))


def _seed_length(vectors: DataFrame) -> int | None:
    """Length of the lowest-id seed candidate (vec_id 0..9); seeds of other lengths are invalid."""
    row = (
        vectors.where(F.col("vec_id").isin(*SEED_IDS))
        .select(F.min_by(F.size("features"), F.col("vec_id")))
        .first()
    )
    return row[0] if row else None


def _valid_and_seeds(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    vectors = _vectors(spark, tables_dir)
    length = _seed_length(vectors)
    valid = vectors.where(F.size("features") == F.lit(length if length is not None else -1))
    seeds = valid.where(F.col("vec_id").isin(*SEED_IDS)).select(
        GROUP, (F.col("vec_id") + 1).cast("int").alias("cluster_id"), F.col("features").alias("centroid")
    )
    return valid, seeds


def embedding_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nearest seed of every valid vector: ``vec_id, cluster_id, distance``."""
    valid, seeds = _valid_and_seeds(spark, tables_dir)
    return K.assign_clusters(valid.select("vec_id", GROUP, "features"), seeds, GROUP).select(
        "vec_id", "cluster_id", "distance"
    )


def _kmeans(spark: SparkSession, tables_dir: str, iterations: int):
    valid, seeds = _valid_and_seeds(spark, tables_dir)
    return valid, K.run_kmeans(valid.select(GROUP, "features"), seeds, iterations, GROUP)


def embedding_kmeans(spark: SparkSession, tables_dir: str, iterations: int = 10) -> DataFrame:
    """Final centroids after ten iterations: ``cluster_id, centroid, members``."""
    _, run = _kmeans(spark, tables_dir, iterations)
    history = K.history_frame(spark, run, GROUP)
    last = history.agg(F.max("iteration")).first()[0]
    return history.where(F.col("iteration") == F.lit(last)).select("cluster_id", "centroid", "members")


def cluster_label_purity(spark: SparkSession, tables_dir: str, iterations: int = 10) -> DataFrame:
    """How well k-means clusters match labels: ``cluster_id, members, majority_label, purity``."""
    valid, run = _kmeans(spark, tables_dir, iterations)
    final = K.final_frame(spark, run, GROUP)
    labelled = valid.where(F.col("label").isNotNull()).select("vec_id", "label", GROUP, "features")
    assigned = K.assign_clusters(labelled, final, GROUP)
    per_label = assigned.groupBy("cluster_id", "label").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("cluster_id")
    ranked = per_label.select(
        "cluster_id",
        "label",
        "n",
        F.sum("n").over(w).alias("members"),
        F.row_number().over(w.orderBy(F.desc("n"), F.asc("label"))).alias("r"),
    ).where("r = 1")
    return ranked.select(
        "cluster_id",
        F.col("members").cast("long"),
        F.col("label").alias("majority_label"),
        (F.col("n") / F.col("members")).alias("purity"),
    )


def nearest_label_centroid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label prediction by nearest label mean: ``vec_id, label, predicted, correct``.

    Training rows are the even ``vec_id``s; the model is each label's exact mean vector.
    Test rows are the odd ``vec_id``s; the nearest mean wins, the lowest label on ties.
    """
    vectors = _vectors(spark, tables_dir).where(F.col("label").isNotNull())
    common = (
        vectors.groupBy(F.size("features").alias("n"))
        .count()
        .orderBy(F.desc("count"), F.asc("n"))
        .first()
    )
    length = common["n"] if common else -1
    valid = vectors.where(F.size("features") == F.lit(length))
    train = valid.where(F.col("vec_id") % 2 == 0).select(GROUP, F.col("label").alias("cluster_id"), "features")
    # Read twice: once for its size, once to be joined.
    model = stored(K.update_centroids(train, GROUP, length).select(GROUP, "cluster_id", "centroid"), "label-means")
    test = valid.where(F.col("vec_id") % 2 == 1).select("vec_id", "label", GROUP, "features")
    predicted = K.assign_clusters(test, model, GROUP)
    return predicted.select(
        "vec_id",
        "label",
        F.col("cluster_id").alias("predicted"),
        (F.col("cluster_id") == F.col("label")).alias("correct"),
    )


# ----------------------------------------------------------------------------- reference SQL

EMBEDDING_ASSIGN_SQL = (
    "WITH v AS (SELECT vec_id, CAST(embedding AS DOUBLE[]) AS f FROM embeddings WHERE embedding IS NOT NULL), "
    "finite AS (SELECT * FROM v WHERE len(list_filter(f, lambda x: x IS NULL OR NOT isfinite(x))) = 0), "
    "n AS (SELECT arg_min(len(f), vec_id) AS n FROM finite WHERE vec_id BETWEEN 0 AND 9), "
    "valid AS (SELECT finite.* FROM finite, n WHERE len(f) = n.n), "
    "seeds AS (SELECT CAST(vec_id + 1 AS INTEGER) AS cluster_id, f AS c FROM valid WHERE vec_id BETWEEN 0 AND 9), "
    "pairs AS (SELECT valid.vec_id, seeds.cluster_id, sqrt(list_reduce(list_transform(list_zip(valid.f, seeds.c), "
    "lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS distance FROM valid, seeds) "
    "SELECT vec_id, cluster_id, distance FROM pairs "
    "QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cluster_id) = 1"
)

LABEL_MEAN_PREDICTIONS_SQL = (
    "WITH v AS (SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS f FROM embeddings "
    "WHERE embedding IS NOT NULL AND label IS NOT NULL), "
    "finite AS (SELECT * FROM v WHERE len(list_filter(f, lambda x: x IS NULL OR NOT isfinite(x))) = 0), "
    "common AS (SELECT len(f) AS n FROM finite GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1), "
    "valid AS (SELECT finite.* FROM finite, common WHERE len(f) = common.n), "
    "coords AS (SELECT label, unnest(f) AS x, generate_subscripts(f, 1) AS i FROM valid WHERE vec_id % 2 = 0), "
    "means AS (SELECT label, list(m ORDER BY i) AS c FROM (SELECT label, i, avg(x) AS m FROM coords GROUP BY ALL) "
    "GROUP BY label), "
    "pairs AS (SELECT t.vec_id, t.label, m.label AS predicted, sqrt(list_reduce(list_transform(list_zip(t.f, m.c), "
    "lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS d FROM valid t, means m WHERE t.vec_id % 2 = 1) "
    "SELECT vec_id, label, predicted, predicted = label AS correct FROM pairs "
    "QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY d, predicted) = 1"
)

_VALID_EMBEDDINGS_CTE = (
    "v AS (SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS f FROM embeddings WHERE embedding IS NOT NULL), "
    "finite AS (SELECT * FROM v WHERE len(list_filter(f, lambda x: x IS NULL OR NOT isfinite(x))) = 0), "
    "n AS (SELECT arg_min(len(f), vec_id) AS n FROM finite WHERE vec_id BETWEEN 0 AND 9), "
    "valid AS (SELECT finite.* FROM finite, n WHERE len(f) = n.n), "
    "c0 AS (SELECT CAST(vec_id + 1 AS INTEGER) AS cluster_id, f AS centroid FROM valid WHERE vec_id BETWEEN 0 AND 9)"
)


def _embedding_chain_sql(iterations: int) -> str:
    parts = [_VALID_EMBEDDINGS_CTE]
    for t in range(iterations):
        parts.append(
            f"a{t} AS (SELECT p.vec_id, p.f, c.cluster_id, sqrt(list_reduce(list_transform(list_zip(p.f, c.centroid), "
            f"lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS d FROM valid p, c{t} c "
            "QUALIFY row_number() OVER (PARTITION BY p.vec_id ORDER BY d, c.cluster_id) = 1)"
        )
        parts.append(
            f"m{t} AS (SELECT cluster_id, list(m ORDER BY i) AS centroid, CAST(max(n) AS BIGINT) AS members "
            f"FROM (SELECT cluster_id, i, avg(x) AS m, count(*) AS n FROM (SELECT cluster_id, unnest(f) AS x, "
            f"generate_subscripts(f, 1) AS i FROM a{t}) GROUP BY ALL) GROUP BY cluster_id)"
        )
        parts.append(f"c{t + 1} AS (SELECT cluster_id, centroid FROM m{t})")
    return "WITH " + ", ".join(parts)


EMBEDDING_KMEANS_SQL = _embedding_chain_sql(10) + " SELECT cluster_id, centroid, members FROM m9"

LABEL_PURITY_SQL = (
    _embedding_chain_sql(10)
    + ", fin AS (SELECT p.vec_id, p.label, c.cluster_id, sqrt(list_reduce(list_transform(list_zip(p.f, c.centroid), "
    "lambda z: (z[1] - z[2]) * (z[1] - z[2])), lambda x, y: x + y)) AS d FROM valid p, c10 c WHERE p.label IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY p.vec_id ORDER BY d, c.cluster_id) = 1), "
    "per AS (SELECT cluster_id, label, count(*) AS n FROM fin GROUP BY ALL) "
    "SELECT cluster_id, CAST(sum(n) OVER (PARTITION BY cluster_id) AS BIGINT) AS members, label AS majority_label, "
    "n / sum(n) OVER (PARTITION BY cluster_id) AS purity FROM per "
    "QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY n DESC, label) = 1"
)
