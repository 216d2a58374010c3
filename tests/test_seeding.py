"""Starting points sampled by squared distance."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from lexmeans.operators.clustering import assign_clusters, nearest_of, run_kmeans
from lexmeans.operators.seeding import sample_seeds
from lexmeans.plans import points as P
from tests.conftest import tables_dir

POINTS = "dataset string, features array<double>"


def test_clusters_that_lie_apart_get_a_seed_each(spark):
    """One cluster holds nine tenths of all points; a seed for each needs more than chance."""
    pick = random.Random(5)
    rows = [("a", [1000.0 * c + pick.random(), pick.random()]) for c in range(8) for _ in range(20 if c else 1260)]
    seeds = sample_seeds(spark.createDataFrame(rows, POINTS).repartition(5), 8).collect()
    assert sorted(int(r.centroid[0] // 1000) for r in seeds) == list(range(8))
    assert [r.cluster_id for r in seeds] == list(range(1, 9))
    again = sample_seeds(spark.createDataFrame(rows[::-1], POINTS).repartition(3), 8).collect()
    assert again == seeds


def test_groups_with_few_different_points_get_all_of_them(spark):
    rows = [("one", [1.0])] * 5 + [("three", [float(i % 3)]) for i in range(9)] + [(None, [2.0, 2.0])]
    seeds = sample_seeds(spark.createDataFrame([r for r in rows if r[0]], POINTS), 4).collect()
    assert sorted((r.dataset, r.centroid[0]) for r in seeds) == [("one", 1.0), ("three", 0.0), ("three", 1.0), ("three", 2.0)]
    assert sample_seeds(spark.createDataFrame([], POINTS), 4).count() == 0


def test_sampled_seeds_start_nearer_to_the_points_than_hashed_ones(spark):
    points = P._points_without_seeds(spark, tables_dir("sf0.01")).persist()
    order = Window.partitionBy("dataset").orderBy(F.xxhash64("features", F.lit(42)), "features")
    hashed = points.select("dataset", "features").distinct().withColumn("cluster_id", F.row_number().over(order)).where("cluster_id <= 8")
    errors = []
    for seeds in (sample_seeds(points, 8), hashed.withColumnRenamed("features", "centroid")):
        run = run_kmeans(points, seeds, 1, held=True)
        errors.append({group: sse for group, _, sse, _ in run.costs})
    points.unpersist()
    assert len(errors[0]) == 3 and all(errors[0][g] < errors[1][g] for g in errors[0])


def test_candidates_are_compared_like_centroids(spark):
    points = spark.createDataFrame([("ab"[n % 2], [float(n % 7), float(n % 5)]) for n in range(200)], "dataset string, features array<double>")
    centroids = {"a": {3: [0.0, 0.0], 1: [2.0, 0.0], 2: [6.0, 4.0]}, "b": {5: [1.0, 1.0]}}
    rows = [(g, i, v) for g, own in centroids.items() for i, v in own.items()]
    table = spark.createDataFrame(rows, "dataset string, cluster_id int, centroid array<double>")
    assert sorted(nearest_of(points, centroids).collect()) == sorted(assign_clusters(points, table).collect())
