"""Saved-run and embedding jobs checked against plain-Python statements of their rules."""

from __future__ import annotations

import math
import os
import re

import pytest

from lexmeans.plans import embeddings as E
from tests import reference_kmeans as R
from tests.compare import duck_records
from tests.conftest import tables_dir

PART = re.compile(r"^runs/[0-9]+/i([0-9]+)/part-[^/]*$")


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def saved(request, duck):
    con = duck(request.param)
    cents: dict = {}
    for r in duck_records(con, "SELECT run_id, file_path, value FROM centroid_lines"):
        m = PART.match(r["file_path"])
        if not m:
            continue
        v = r["value"][:-1] if r["value"].endswith("\r") else r["value"]
        head, body = v.split("\t")
        fields = body.split(",")
        if fields[-1] == "":
            fields = fields[:-1]
        cents.setdefault((r["run_id"], int(m.group(1))), {})[int(head)] = [float(x) for x in fields]
    runs = {r["run_id"]: r for r in duck_records(con, "SELECT * FROM kmeans_runs")}
    return cents, runs, request.param


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def vectors(request, duck):
    rows = duck_records(duck(request.param), "SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e, label FROM embeddings")
    return request.param, {r["vec_id"]: (r["e"], r["label"]) for r in rows}


def _valid(vectors):
    seeds = {i: v for i, (v, _) in vectors.items() if i < 10 and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    n = len(seeds[min(seeds)])
    valid = {i: (v, l) for i, (v, l) in vectors.items()
             if v is not None and len(v) == n and all(x is not None and math.isfinite(x) for x in v)}
    return valid, {i + 1: v for i, (v, _) in valid.items() if i < 10}


def test_embedding_assign_and_kmeans(spark, vectors):
    scale, vectors = vectors
    d = tables_dir(scale)
    valid, seeds = _valid(vectors)
    got = {r.vec_id: (r.cluster_id, r.distance) for r in E.embedding_assign(spark, d).collect()}
    assert got.keys() == valid.keys()
    for i, (v, _) in valid.items():
        cid, dist = R.nearest(v, seeds)
        assert got[i][0] == cid and math.isclose(got[i][1], dist, rel_tol=1e-12, abs_tol=1e-15)
    km = {r.cluster_id: (r.centroid, r.members) for r in E.embedding_kmeans(spark, d).collect()}
    pts = [valid[i][0] for i in sorted(valid)]
    final = R.lloyd(pts, seeds, 10)[-1][1]
    assert km.keys() == final.keys()
    for cid, (vec, n) in final.items():
        assert km[cid][1] == n
        assert all(math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12) for a, b in zip(km[cid][0], vec))
    purity = {r.cluster_id: r for r in E.cluster_label_purity(spark, d).collect()}
    cents = {c: v for c, (v, _) in final.items()}
    by_cluster: dict = {}
    for i, (v, l) in valid.items():
        if l is not None:
            by_cluster.setdefault(R.nearest(v, cents)[0], []).append(l)
    for cid, labels in by_cluster.items():
        counts = {x: labels.count(x) for x in set(labels)}
        best = min(counts, key=lambda x: (-counts[x], x))
        r = purity[cid]
        assert (r.members, r.majority_label) == (len(labels), best)
        assert math.isclose(r.purity, counts[best] / len(labels))


def test_nearest_label_centroid(spark, vectors):
    scale, vectors = vectors
    rows = {r.vec_id: r for r in E.nearest_label_centroid(spark, tables_dir(scale)).collect()}
    labelled = {i: (v, l) for i, (v, l) in vectors.items()
                if v is not None and l is not None and all(x is not None and math.isfinite(x) for x in v)}
    lengths = [len(v) for v, _ in labelled.values()]
    n = max(set(lengths), key=lambda x: (lengths.count(x), -x))
    valid = {i: (v, l) for i, (v, l) in labelled.items() if len(v) == n}
    sums: dict = {}
    for i, (v, l) in valid.items():
        if i % 2 == 0:
            acc = sums.setdefault(l, ([0.0] * n, [0]))
            for k, x in enumerate(v):
                acc[0][k] += x
            acc[1][0] += 1
    means = {l: [s / c[0] for s in acc] for l, (acc, c) in sums.items()}
    expected = {i: R.nearest(v, means)[0] for i, (v, l) in valid.items() if i % 2 == 1}
    assert {i: r.predicted for i, r in rows.items()} == expected
    assert all(r.correct == (r.predicted == r.label) for r in rows.values())
