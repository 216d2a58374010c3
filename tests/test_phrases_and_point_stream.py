"""Phrase search and k-means models that follow a stream of points."""

from __future__ import annotations

import random

import pytest

from lexmeans.operators.phrases import find_phrases, write_phrase_index
from lexmeans.plans import vocabulary
from lexmeans.streaming.point_stream import POINT_SCHEMA, latest_models, update_models
from tests.compare import assert_same_rows, duck_records, spark_records
from tests.conftest import tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_phrases_equal_sql(spark, duck, scale):
    found = spark_records(vocabulary.phrase_search(spark, tables_dir(scale)))
    assert found
    assert_same_rows(found, duck_records(duck(scale), vocabulary.PHRASE_PLACES_SQL), ["phrase", "file_name", "word_no"])


def test_phrases_cross_lines_and_may_repeat_a_word(spark, tmp_path):
    lines = [(1, "f", 1, "a a"), (2, "f", 2, None), (3, "f", 2, "A, b"), (4, "f", 9, "a"), (5, "g", 1, "b a b"), (6, "h", 1, "a")]
    write_phrase_index(spark.createDataFrame(lines, "line_id long, file_name string, line_no long, text string"), f"{tmp_path}/index")
    index = spark.read.parquet(f"{tmp_path}/index")
    found = find_phrases(index, ["a a", "A-b", "b a", "", "missing", "a missing"])
    assert sorted(tuple(r) for r in found.collect()) == [
        ("A-b", "f", 3, 2), ("A-b", "g", 2, 1), ("a a", "f", 1, 1), ("a a", "f", 2, 1), ("b a", "f", 4, 2), ("b a", "g", 1, 1),
    ]
    assert "PushedFilters: [In(word" in found._jdf.queryExecution().toString()


def test_models_follow_the_stream_over_a_restart(spark, tmp_path):
    pick = random.Random(3)
    rounds = [[(name, pick.randrange(100), pick.randrange(100)) for name in "aab" for _ in range(20)] for _ in range(4)]
    seeds = {("a", 1): (0, 0), ("a", 2): (90, 90), ("a", 3): (900, 900), ("b", 1): (5, 5)}
    seed_table = spark.createDataFrame([(*k, [float(x) for x in v]) for k, v in seeds.items()], "dataset string, cluster_id int, centroid array<double>")
    model = {key: (v, [0, 0], 0) for key, v in seeds.items()}
    for number, rows in enumerate(rounds):
        lines = [(0, name, "file", 0, f"{x},{y}") for name, x, y in rows] + [(0, "a", "file", 0, v) for v in ("1,2,3", "x", "")] + [(0, "seedless", "file", 0, "1,2")]
        spark.createDataFrame(lines, POINT_SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/landing/{number}")
        if number != 1:
            # The second and third round land together and still count one after the other.
            update_models(spark, f"{tmp_path}/landing/*", seed_table, f"{tmp_path}/models", f"{tmp_path}/checkpoint")
        got: dict = {}
        for name, x, y in rows:
            near = min((k for k in model if k[0] == name), key=lambda k: ((model[k][0][0] - x) ** 2 + (model[k][0][1] - y) ** 2, k))
            got.setdefault(near, []).append((x, y))
        for key, points in got.items():
            _, sums, members = model[key]
            sums = [s + sum(p[i] for p in points) for i, s in enumerate(sums)]
            members += len(points)
            model[key] = ([s / members for s in sums], sums, members)
    # All rounds were read; with a new checkpoint they are repeated, and the saved models stay.
    for checkpoint in ("checkpoint", "other"):
        update_models(spark, f"{tmp_path}/landing/*", seed_table, f"{tmp_path}/models", f"{tmp_path}/{checkpoint}")
        found = {(r.dataset, r.cluster_id): (list(r.centroid), r.members) for r in latest_models(spark, f"{tmp_path}/models").collect()}
        assert found == {k: (pytest.approx(c), n) for k, (c, _, n) in model.items() if n}
