"""Vector parsing and k-means: hand-written cases and brute-force comparisons."""

from __future__ import annotations

import math

import pandas as pd
import pyarrow as pa
import pytest

from lexmeans.functions.vectors import java_double_text, parse_vector_column
from lexmeans.operators import clustering as K
from lexmeans.plans import points as P
from lexmeans.sources.vectors import read_centroid_files, read_seeds, write_centroids
from tests import reference_kmeans as R
from tests.compare import duck_records
from tests.conftest import tables_dir


def _parse(spark, lines):
    df = spark.createDataFrame(list(enumerate(lines)), "id long, value string")
    rows = parse_vector_column(df, "value", ["id"]).collect()
    return {r.id: (r.status, r.features) for r in rows}


def test_vector_line_cases(spark):
    lines = ["1 2 3", "1  2  3", "1,2,3,", "1, 2, 3", "1,,2,3", "1e-3 2d 3f", "1,2 3", "1\t2\t3",
             "NaN 0 0", "", "   ", "\r", "1 2 3\r", "n/a", "1e999 0 0", ".5 -1. +2", "1 2 3\r\r", "  \r\r"]
    got = _parse(spark, lines)
    for i in range(5):
        assert got[i] == ("ok", [1.0, 2.0, 3.0]), lines[i]
    assert got[5] == ("ok", [0.001, 2.0, 3.0])
    for i in (6, 7, 8, 13, 14):
        assert got[i][0] == "bad_number", lines[i]
    for i in (9, 10, 11):
        assert got[i][0] == "blank"
    assert got[12] == ("ok", [1.0, 2.0, 3.0])
    assert got[15] == ("ok", [0.5, -1.0, 2.0])
    # After one CR is dropped, a second CR is part of the last field or line.
    assert got[16][0] == "bad_number" and got[17][0] == "bad_number"


def _frame(spark, rows, group="g"):
    return spark.createDataFrame(rows, f"{group} string, pid long, features array<double>")


def _cents(spark, rows, group="g"):
    return spark.createDataFrame(rows, f"{group} string, cluster_id int, centroid array<double>")


def test_distance_and_tie(spark):
    pts = _frame(spark, [("a", 1, [1.0, 2.0, 2.0]), ("b", 2, [1.0, 0.0])])
    cents = _cents(spark, [("a", 1, [0.0, 0.0, 0.0]), ("b", 10, [2.0, 0.0]), ("b", 2, [0.0, 0.0])])
    got = {r.pid: (r.cluster_id, r.distance) for r in K.assign_clusters(pts, cents, "g").collect()}
    assert got == {1: (1, 3.0), 2: (2, 1.0)}


def test_empty_cluster_drops_and_true_mean(spark):
    pts = _frame(spark, [("a", i, [x]) for i, x in enumerate([0.0, 2.0, 10.0, 12.0])])
    cents = _cents(spark, [("a", 1, [0.0]), ("a", 2, [100.0]), ("a", 3, [10.0])])
    got = {r.cluster_id: (r.centroid, r.members) for r in K.kmeans_step(pts, cents, "g").collect()}
    assert got == {1: ([1.0], 2), 3: ([11.0], 2)}
    # Three points in one partition and one in another: the exact mean, not a mean of means.
    skewed = _frame(spark, [("a", 1, [0.0]), ("a", 2, [0.0]), ("a", 3, [0.0])]).union(
        _frame(spark, [("a", 4, [4.0])])
    )
    one = _cents(spark, [("a", 1, [0.0])])
    assert [r.centroid for r in K.kmeans_step(skewed, one, "g").collect()] == [[1.0]]
    run = K.run_kmeans(skewed.repartition(3), one, 2, "g")
    assert run.final == {"a": {1: [1.0]}}


def test_history_fixture(spark):
    pts = _frame(spark, [("a", i, [x]) for i, x in enumerate([0.0, 2.0, 10.0, 12.0])])
    cents = _cents(spark, [("a", 1, [0.0]), ("a", 2, [2.0])])
    run = K.run_kmeans(pts, cents, 3, "g")
    hist = {(it, cid): vec for _, it, cid, vec, _ in run.history}
    assert hist[(0, 1)] == [0.0] and hist[(0, 2)] == [8.0]
    assert hist[(1, 1)] == [1.0] and hist[(1, 2)] == [11.0]
    assert hist[(2, 1)] == [1.0] and hist[(2, 2)] == [11.0]
    assert [c[1] for c in run.costs] == [0, 1, 2]


def test_unequal_dimensions_and_missing_seeds_fail(spark):
    seeds = spark.createDataFrame(
        [("a", "f", 1, "0 0 0"), ("a", "f", 2, "1 1")], "dataset string, file_name string, line_no long, value string"
    )
    with pytest.raises(Exception):
        read_seeds(seeds).collect()
    bad = spark.createDataFrame([("a", "f", 1, "0 x 0")], "dataset string, file_name string, line_no long, value string")
    with pytest.raises(Exception):
        read_seeds(bad).collect()


def test_seed_numbering_across_files(spark):
    rows = [("a", "b", 1, "5"), ("a", "a", 2, "2\r"), ("a", "a", 1, "1"), ("a", "b", 2, "  "), ("a", "b", 3, "6")]
    seeds = spark.createDataFrame(rows, "dataset string, file_name string, line_no long, value string")
    got = {r.cluster_id: r.centroid for r in read_seeds(seeds).collect()}
    assert got == {1: [1.0], 2: [2.0], 3: [5.0], 4: [6.0]}


def test_java_double_text():
    cases = {0.5: "0.5", -12.0: "-12.0", 1e-4: "1.0E-4", 1e7: "1.0E7", 0.001: "0.001", 1e23: "1.0E23",
             12345678.9: "1.23456789E7", 0.0: "0.0", 100.0: "100.0", 9999999.0: "9999999.0",
             0.30000000000000004: "0.30000000000000004", -2.5e-300: "-2.5E-300"}
    for x, text in cases.items():
        assert java_double_text(x) == text
        assert float(text) == x


def test_centroid_file_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(3, [0.5, 0.0001]), (1, [-1e23, 1.0 / 3.0])], "cluster_id int, centroid array<double>")
    path = write_centroids(df, str(tmp_path / "run"), 2)
    assert path.endswith("/i2")
    lines = sorted(r.value for r in spark.read.text(path).collect())
    assert "3\t0.5,1.0E-4," in lines
    back = {r.cluster_id: r.centroid for r in read_centroid_files(spark, path).collect()}
    assert back == {3: [0.5, 0.0001], 1: [-1e23, 1.0 / 3.0]}
    with pytest.raises(Exception):
        write_centroids(df, str(tmp_path / "run"), 2)


# ----------------------------------------------------------------------------- stored tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def stored(request, duck):
    con = duck(request.param)
    seed_rows = [tuple(r.values()) for r in duck_records(con, "SELECT dataset, file_name, line_no, value FROM seed_lines")]
    point_rows = [tuple(r.values()) for r in duck_records(con, "SELECT point_line_id, dataset, value FROM point_lines")]
    dims = R.dims_of(seed_rows)
    return {
        "seeds": R.seeds_of(seed_rows),
        "dims": dims,
        "points": R.points_of(point_rows, dims),
        "rows": point_rows,
        "scale": request.param,
    }


def test_seeds_and_points(spark, stored):
    d = tables_dir(stored["scale"])
    seeds = {(r.dataset, r.cluster_id): r.centroid for r in P.read_seeds(spark, d).collect()}
    assert seeds == {(ds, c): v for ds, cs in stored["seeds"].items() for c, v in cs.items()}
    pts = {r.point_line_id: (r.dataset, r.features) for r in P.read_points(spark, d).collect()}
    assert pts == stored["points"]
    rejected = {r.point_line_id: r.reason for r in P.point_quarantine(spark, d).collect()}
    for pid, ds, value in stored["rows"]:
        status, vec = R.parse_line(value)
        if status == "blank" or pid in stored["points"]:
            assert pid not in rejected
        else:
            expected = "bad_number" if status == "bad_number" else "wrong_dimension"
            assert rejected[pid] == expected, value


def test_point_summary(spark, stored):
    rows = {r.dataset: r for r in P.point_summary(spark, tables_dir(stored["scale"])).collect()}
    for ds, r in rows.items():
        vecs = [v for (g, v) in stored["points"].values() if g == ds]
        assert r.points == len(vecs) and r.dims == stored["dims"][ds]
        assert r.lines == r.blank + r.malformed + r.points
        assert r.distinct_points == len({tuple(v) for v in vecs})
        mean = [sum(c) / len(vecs) for c in zip(*vecs)]
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for a, b in zip(r.mean, mean))


def test_assignment_margin_and_farthest(spark, stored):
    d = tables_dir(stored["scale"])
    got = {r.point_line_id: (r.cluster_id, r.distance) for r in P.assign_clusters(spark, d).collect()}
    assert len(got) == len(stored["points"])
    for pid, (ds, vec) in stored["points"].items():
        cid, dist = R.nearest(vec, stored["seeds"][ds])
        assert got[pid][0] == cid and math.isclose(got[pid][1], dist, rel_tol=1e-12)
    margins = {r.point_line_id: r for r in P.nearest_centroid_margin(spark, d).collect()}
    for pid, (ds, vec) in list(stored["points"].items())[:500]:
        ds_d = sorted(R.dist(vec, c) for c in stored["seeds"][ds].values())
        m = margins[pid]
        assert math.isclose(m.nearest, ds_d[0], rel_tol=1e-12) and math.isclose(m.second, ds_d[1], rel_tol=1e-12)
        assert m.margin >= 0
    n_pairs = P.centroid_distances(spark, d).count()
    assert n_pairs == sum(len(stored["seeds"][ds]) for ds, _ in stored["points"].values())
    far = P.farthest_points(spark, d).collect()
    by_cluster: dict = {}
    for pid, (c, dist) in got.items():
        by_cluster.setdefault((stored["points"][pid][0], c), []).append((-dist, pid))
    for r in far:
        expected = sorted(by_cluster[(r.dataset, r.cluster_id)])[r.rank - 1]
        assert expected[1] == r.point_line_id


def _points_by_dataset(stored):
    out: dict = {}
    for pid in sorted(stored["points"]):
        ds, vec = stored["points"][pid]
        out.setdefault(ds, []).append(vec)
    return out


def test_kmeans_matches_brute_force(spark, stored):
    d = tables_dir(stored["scale"])
    hist = {(r.dataset, r.iteration, r.cluster_id): (r.centroid, r.members) for r in P.kmeans_history(spark, d).collect()}
    costs = {(r.dataset, r.iteration): (r.sse, r.clusters) for r in P.kmeans_cost_history(spark, d).collect()}
    final = {(r.dataset, r.cluster_id): r.centroid for r in P.kmeans_final(spark, d, iterations=10).collect()}
    step = {(r.dataset, r.cluster_id): (r.centroid, r.members) for r in P.kmeans_step(spark, d).collect()}
    for ds, vecs in _points_by_dataset(stored).items():
        expected = R.lloyd(vecs, stored["seeds"][ds], 10)
        for it, cents, sse in expected:
            assert math.isclose(costs[(ds, it)][0], sse, rel_tol=1e-9)
            assert costs[(ds, it)][1] == len(cents)
            for cid, (vec, n) in cents.items():
                got_vec, got_n = hist[(ds, it, cid)]
                assert got_n == n
                assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for a, b in zip(got_vec, vec))
                if it == 0:
                    assert step[(ds, cid)][1] == n
                if it == 9:
                    assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for a, b in zip(final[(ds, cid)], vec))
        assert sum(1 for k in hist if k[0] == ds and k[1] == 9) == len(expected[-1][1])
        sses = [s for _, _, s in expected]
        assert all(b <= a * (1 + 1e-12) for a, b in zip(sses, sses[1:]))


def test_kmeans_until_stable_and_profile(spark, stored):
    d = tables_dir(stored["scale"])
    rows = P.kmeans_until_stable(spark, d).collect()
    prof = {(r.dataset, r.cluster_id): r for r in P.cluster_profile(spark, d).collect()}
    for ds, vecs in _points_by_dataset(stored).items():
        mine = [r for r in rows if r.dataset == ds]
        n_it = mine[0].iterations
        history = R.lloyd(vecs, stored["seeds"][ds], 100)
        prev = None
        stop = len(history)
        cur = dict(stored["seeds"][ds])
        for it, cents, _ in history:
            assign = [R.nearest(v, cur)[0] for v in vecs]
            if prev is not None and assign == prev:
                stop = it + 1
                break
            prev = assign
            cur = {c: v for c, (v, _) in cents.items()}
        assert n_it == stop
        ten = R.lloyd(vecs, stored["seeds"][ds], 10)[-1][1]
        members = {}
        for v in vecs:
            cid, _ = R.nearest(v, {c: x for c, (x, _) in ten.items()})
            members[cid] = members.get(cid, 0) + 1
        for cid, n in members.items():
            assert prof[(ds, cid)].members == n


def test_write_centroids_lines(spark, stored):
    rows = P.write_centroids(spark, tables_dir(stored["scale"])).collect()
    for r in rows:
        head, body = r.line.split("\t")
        assert int(head) == r.cluster_id and body.endswith(",")
        assert [float(x) for x in body[:-1].split(",")] == r.centroid


def test_vectorized_step_equals_column_expressions(spark):
    d = tables_dir("sf0.01")
    pts = P._points(spark, d)
    seeds = P._seeds(spark, d)
    by_expr = {(r.dataset, r.cluster_id): (r.centroid, r.members) for r in P.kmeans_step(spark, d).collect()}
    run = K.run_kmeans(pts, seeds, 1, "dataset")
    for g, it, cid, vec, n in run.history:
        exp_vec, exp_n = by_expr[(g, cid)]
        assert n == exp_n and all(math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-15) for a, b in zip(vec, exp_vec))
    assert len(run.history) == len(by_expr)


def test_kmeans_operators_zero_and_more_iterations(spark):
    pts = _frame(spark, [("a", i, [x]) for i, x in enumerate([0.0, 2.0, 10.0, 12.0])])
    cents = _cents(spark, [("a", 1, [0.0]), ("a", 2, [2.0])])
    assert {r.cluster_id: r.centroid for r in K.kmeans(pts, cents, 0, "g").collect()} == {1: [0.0], 2: [2.0]}
    assert K.kmeans_history(pts, cents, 0, "g").count() == 0
    assert {r.cluster_id: r.centroid for r in K.kmeans(pts, cents, 5, "g").collect()} == {1: [1.0], 2: [11.0]}
    hist = K.kmeans_history(pts, cents, 5, "g")
    assert hist.count() == 10 and {r.iteration for r in hist.collect()} == set(range(5))


def test_kmeans_random_seeds_properties(spark, duck):
    d = tables_dir("sf0.01")
    rows = P.kmeans_random_seeds(spark, d, k=5, iterations=4).collect()
    point_rows = [tuple(r.values()) for r in duck_records(duck("sf0.01"), "SELECT point_line_id, dataset, value FROM point_lines")]
    by_ds: dict = {}
    for pid, ds, value in point_rows:
        status, vec = R.parse_line(value)
        if status == "ok":
            by_ds.setdefault(ds, []).append(vec)
    for ds, vecs in by_ds.items():
        lengths = [len(v) for v in vecs]
        dims = max(set(lengths), key=lambda n: (lengths.count(n), -n))
        valid = [v for v in vecs if len(v) == dims]
        mine = [r for r in rows if r.dataset == ds]
        assert 0 < len(mine) <= 5 and all(1 <= r.cluster_id <= 5 for r in mine)
        assert sum(r.members for r in mine) == len(valid)
        assert all(len(r.centroid) == dims for r in mine)
        # Ids never change: one more Lloyd step can only keep or drop them.
        cents = {r.cluster_id: r.centroid for r in mine}
        (_, nxt, _), = R.lloyd(valid, cents, 1)
        assert set(nxt) <= set(cents)


def test_salted_join_beyond_broadcast_limit_gives_same_assignment(spark, monkeypatch):
    pts = _frame(spark, [("a", i, [float(i % 17), float(i % 5)]) for i in range(300)]
                 + [("b", 1000 + i, [float(i)]) for i in range(40)]).repartition(5)
    cents = _cents(spark, [("a", 1, [0.0, 0.0]), ("a", 2, [10.0, 4.0]), ("a", 3, [16.0, 0.0]),
                           ("b", 7, [3.0]), ("b", 9, [30.0])])
    broadcast = {(r.pid, r.cluster_id, r.distance) for r in K.assign_clusters(pts, cents, "g").collect()}
    monkeypatch.setattr(K, "BROADCAST_BYTE_LIMIT", 1)
    salted_df = K.assign_clusters(pts, cents, "g")
    assert "_salt" in salted_df._jdf.queryExecution().executedPlan().toString()
    salted = {(r.pid, r.cluster_id, r.distance) for r in salted_df.collect()}
    assert salted == broadcast and len(salted) == 340


def test_points_that_cannot_be_assigned_fail_the_job(spark):
    points = spark.createDataFrame([("a", [0.0, 1.0])], "dataset string, features array<double>")
    for group, centroid in (("a", [0.0]), ("b", [0.0, 1.0])):
        centroids = spark.createDataFrame([(group, 1, centroid)], "dataset string, cluster_id int, centroid array<double>")
        for operator in (K.assign_clusters, K.centroid_distances):
            with pytest.raises(Exception, match="centroid"):
                operator(points, centroids).collect()


def test_a_task_sends_one_row_per_centroid_whatever_its_batches():
    batches = [pd.DataFrame({"dataset": ["a", "a"], "features": [[float(i)], [9.0]]}) for i in range(5)]
    arrow = (pa.RecordBatch.from_pandas(b, preserve_index=False) for b in batches)
    parts = K._partial_stats("dataset", {"a": {1: [0.0], 2: [10.0]}}, None, 1)(arrow)
    rows = pa.Table.from_batches(parts).to_pandas()
    assert list(rows["cluster_id"]) == [1, 2]
    assert list(rows["n"]) == [5, 5]
    assert [s[0] for s in rows["sums"]] == [10.0, 45.0]
