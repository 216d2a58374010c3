"""Mined negatives, compared with scoring every pair."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexmeans.llm import hard_negatives
from lexmeans.llm.hard_negatives import mine_hard_negatives, whole_vectors

SCHEMA = "id long, label int, vector array<long>, block string, positives int"


def expected(rows):
    rows = sorted({r[0]: r for r in rows if None not in r[:3] and len(r[2])}.values())
    found = []
    for anchor, label, vector, *_ in rows:
        if anchor % 5:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, own) for i, own, v, *_ in rows if i != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            inside = [(s, i) for s, i, own in scored if own != label and 50 * -p <= 100 * -s <= 95 * -p]
            found += [(anchor, positive, rank, i, -p, -s) for rank, (s, i) in enumerate(inside[:3], 1)]
    return sorted(found)


@pytest.mark.parametrize("sizes", [(8192, 1024), (50, 16)])
def test_equals_scoring_every_pair(spark, monkeypatch, sizes):
    monkeypatch.setattr(hard_negatives, "_CANDIDATES", sizes[0])
    monkeypatch.setattr(hard_negatives, "_ANCHORS", sizes[1])
    pick = np.random.default_rng(4)
    centres = pick.normal(size=(4, 20)) * 60
    rows = []
    for i in range(400):
        label = int(pick.integers(4))
        vector = (centres[label] * 0.4 + centres[0] + pick.normal(size=20) * 50).astype(int).tolist()
        rows.append((i, label, vector, "clash", i))
    rows += [(1000 + i, i % 4, rows[7][2], None, None) for i in range(60)]  # ties
    rows += [rows[5], rows[5], (1100, None, rows[1][2], None, None), (1105, 1, None, None, None), (1110, 1, [], None, None), (1115, 9, [0] * 20, None, None), (1120, 8, rows[1][2], None, None)]
    found = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("id") % 5 == 0)
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(tuple(r) for r in found.collect()) == expected(rows) != []


def test_no_rows_and_odd_components(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    rows = [([0.5, -0.001],), ([float("nan"), 1.0],), ([float("inf")],), ([None, 1.0],), (None,), ([],)]
    found = spark.createDataFrame(rows, "v array<float>").select(whole_vectors(F.col("v"))).collect()
    assert [r[0] for r in found] == [[128, -1], None, None, None, None, []]
