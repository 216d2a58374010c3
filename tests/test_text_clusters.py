"""Files clustered by their words."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lexmeans.operators import text_clusters
from lexmeans.operators.text_clusters import cluster_texts
from lexmeans.plans import vocabulary
from tests.compare import assert_same_rows, duck_records, spark_records
from tests.conftest import tables_dir


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_clusters_equal_sql(spark, duck, scale):
    found = spark_records(vocabulary.cluster_files_by_words(spark, tables_dir(scale)))
    assert_same_rows(found, duck_records(duck(scale), vocabulary.FILES_BY_WORDS_SQL), ["file_name"])


def test_split_words_give_the_same_clusters(spark, monkeypatch):
    pick = random.Random(6)
    rows = [(f"f{i:02}", f"w{(i % 3) * 5 + w}", pick.randrange(1, 9)) for i in range(60) for w in pick.sample(range(8), 5)]
    rows += [("same-1", "only", 40), ("same-2", "only", 50), ("one", "", 1)]
    counts = spark.createDataFrame(rows, "file_name string, word string, cnt long")
    together = spark_records(cluster_texts(counts, 4, 5))
    assert len(together) == 63
    monkeypatch.setattr(text_clusters, "_FILES_A_PART", 7)
    monkeypatch.setattr(text_clusters, "BROADCAST_BYTE_LIMIT", 0)
    assert_same_rows(spark_records(cluster_texts(counts, 4, 5)), together, ["file_name"])
    exact = [r for r in together if r["file_name"].startswith("same")]
    assert len({r["cluster_id"] for r in exact}) == 1 and [r["distance"] for r in exact] == [0.0, 0.0]
    assert cluster_texts(counts.where(F.lit(False))).count() == 0


def test_counts_are_computed_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    rows = [(f"f{n % 4}", f"w{n % 9}", n + 1) for n in range(36)]
    counts = spark.createDataFrame(rows, "file_name string, word string, cnt long")
    assert cluster_texts(counts.mapInArrow(counted, counts.schema), starts=2, iterations=3).count() == 4
    assert computed.value == len(rows)
