"""Checks of clustering inputs and the choice of the number of clusters."""

from __future__ import annotations

import os
import random

import pytest

from lexmeans.plans import points
from tests.compare import assert_same_rows, duck_records, spark_records
from tests.conftest import tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_input_report_equals_sql(spark, duck, scale):
    found = spark_records(points.check_clustering_inputs(spark, tables_dir(scale)))
    assert_same_rows(found, duck_records(duck(scale), points.CLUSTERING_INPUTS_SQL), ["dataset"])


@pytest.fixture
def tables(spark, tmp_path):
    """Writes small invented tables of seed and point lines."""

    def write(seeds, lines):
        seed_rows = [(i, name, "seeds", i, v) for i, (name, v) in enumerate(seeds)]
        spark.createDataFrame(seed_rows, "seed_line_id long, dataset string, file_name string, line_no long, value string").write.parquet(f"{tmp_path}/seed_lines.parquet")
        rows = [(i, name, v) for i, (name, v) in enumerate(lines)]
        spark.createDataFrame(rows, "point_line_id long, dataset string, value string").write.parquet(f"{tmp_path}/point_lines.parquet")
        spark.createDataFrame([("registered",)], "dataset string").write.parquet(f"{tmp_path}/kmeans_runs.parquet")
        return str(tmp_path)

    return write


def test_every_verdict_and_the_refusal(spark, tables):
    seeds = [("good", "1,2,"), ("good", "  "), ("good", "3 4\r"), ("bad", "1,2"), ("bad", "1,x"), ("unequal", "1"), ("unequal", "1 2"), ("lonely", "1 2")]
    lines = [("good", "1 2"), ("good", ""), ("good", "1"), ("good", "NaN 1"), ("bad", "5,6"), ("unequal", "1"), ("lonely", "1"), ("seedless", "1 2")]
    folder = tables(seeds, lines)
    found = {r.dataset: tuple(r)[1:] for r in points.check_clustering_inputs(spark, folder).collect()}
    assert found == {
        "good": (2, 0, 2, 1, 2, "ok"),
        "bad": (1, 1, 2, 1, 0, "bad_seeds"),
        "unequal": (2, 0, None, 0, 1, "unequal_seeds"),
        "lonely": (1, 0, 2, 0, 1, "no_points"),
        "seedless": (0, 0, None, 0, 1, "no_seeds"),
        "registered": (0, 0, None, 0, 0, "no_seeds"),
    }
    for job in (points.kmeans_final, points.kmeans_choose_k):
        with pytest.raises(ValueError, match=r"bad \(bad_seeds\), lonely \(no_points\), seedless \(no_seeds\), unequal"):
            job(spark, folder)


def _scored(rows, seeds, k):
    """Lloyd's iterations and silhouettes over all pairs of points."""
    centroids = dict(enumerate(seeds[:k]))

    def apart(a, b):
        return sum((x - y) ** 2 for x, y in zip(a, b))

    def assigned():
        return [min(centroids, key=lambda c: (apart(p, centroids[c]), c)) for p in rows]

    for _ in range(10):
        own = assigned()
        members = {c: [p for p, o in zip(rows, own) if o == c] for c in centroids}
        centroids = {c: [sum(x) / len(ps) for x in zip(*ps)] for c, ps in members.items() if ps}
    own = assigned()
    members = {c: [p for p, o in zip(rows, own) if o == c] for c in set(own)}
    total = 0.0
    for p, o in zip(rows, own):
        if len(members) > 1 and len(members[o]) > 1:
            a = sum(apart(p, q) for q in members[o]) / (len(members[o]) - 1)
            b = min(sum(apart(p, q) for q in ps) / len(ps) for c, ps in members.items() if c != o)
            total += (b - a) / max(a, b)
    sse = sum(apart(p, centroids[o]) for p, o in zip(rows, own))
    return len(members), sse, total / len(rows) if len(members) > 1 else None


def test_choice_equals_comparing_all_points(spark, tables):
    pick = random.Random(2)
    corners = [(0, 0), (9, 0), (0, 9), (400, 400)]
    lines, expected = [], {}
    for name, size in (("three", 3), ("one", 1)):
        rows = [tuple(c + round(pick.gauss(0, 1), 3) for c in pick.choice(corners[:size])) for _ in range(90)]
        rows += [rows[0], rows[0]]
        if name == "three":
            rows.append((380.0, 380.0))
        seeds = [rows[3], rows[5], corners[3], rows[8], rows[9], rows[9]]
        expected |= {(name, k): _scored(rows, seeds, k) for k in range(1, 7)}
        lines.append((name, seeds, rows))
    folder = tables(
        [(name, " ".join(map(str, v))) for name, seeds, _ in lines for v in seeds],
        [(name, ",".join(map(str, v))) for name, _, rows in lines for v in rows],
    )
    found = points.kmeans_choose_k(spark, folder).collect()
    assert {(r.dataset, r.k) for r in found} == set(expected) and len(found) == len(expected)
    for r in found:
        clusters, sse, silhouette = expected[r.dataset, r.k]
        assert r.clusters == clusters and r.sse == pytest.approx(sse)
        assert r.silhouette == (None if silhouette is None else pytest.approx(silhouette, abs=1e-6))
    for name in ("three", "one"):
        own = sorted((r for r in found if r.dataset == name and r.silhouette is not None), key=lambda r: (-r.silhouette, r.k))
        assert [r.k for r in found if r.dataset == name and r.best] == [own[0].k]


def test_written_centroids_leave_other_files_out(spark, tables, tmp_path):
    folder = tables([("a", "1"), ("a", "9")], [("a", "2"), ("a", "8")])
    out = tmp_path / "out"
    other = out / "other" / "i3"
    os.makedirs(other)
    (other / "part-0").write_text("7\t1.0,\n")
    rows = points.write_centroids(spark, folder, str(out)).collect()
    assert sorted((r.dataset, r.cluster_id, r.line) for r in rows) == [("a", 1, "1\t2.0,"), ("a", 2, "2\t8.0,")]
