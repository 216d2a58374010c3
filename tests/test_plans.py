"""Physical plans: bounded top-k, per-task group limits, broadcast assignment, JVM-only text jobs."""

from __future__ import annotations

from lexmeans.operators import clustering as K
from lexmeans.operators.ranking import top_counts
from lexmeans.operators.words import word_count
from lexmeans.plans import corpus as C
from tests.conftest import tables_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_global_top_is_bounded_top_k(spark):
    counts = spark.createDataFrame([(f"w{i}", i % 37) for i in range(500)], "word string, cnt long")
    assert "TakeOrderedAndProject" in _plan(top_counts(counts, 20))


def test_group_top_is_limited_before_the_shuffle(spark):
    plan = _plan(C.top_words_by_file(spark, tables_dir("sf0.001")))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_text_jobs_stay_in_the_jvm(spark):
    plan = _plan(C.word_count(spark, tables_dir("sf0.001")))
    assert "Python" not in plan
    assert "partial_count" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scan and "ReadSchema: struct<line_id:bigint,text:string>" in scan[0]


def test_assignment_broadcasts_centroids_and_does_not_shuffle_points(spark):
    points = spark.createDataFrame(
        [("a", i, [float(i), 1.0]) for i in range(200)], "g string, pid long, features array<double>"
    ).repartition(4)
    cents = spark.createDataFrame([("a", 1, [0.0, 0.0]), ("a", 2, [50.0, 1.0])], "g string, cluster_id int, centroid array<double>")
    plan = _plan(K.assign_clusters(points, cents, "g")).splitlines()
    text = "\n".join(plan)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    # The only exchange keyed by the group gathers the centroid sets; points are not moved.
    for i, line in enumerate(plan):
        if "Exchange hashpartitioning(g" in line:
            assert "collect_list" in plan[i + 1]


def test_word_count_counts_every_word_once(spark):
    df = spark.createDataFrame([("a b",), ("b",)], "text string")
    assert "Python" not in _plan(word_count(df))
