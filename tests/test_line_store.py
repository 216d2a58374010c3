"""The bucketed store of corpus lines: same counts, no text moved."""

from __future__ import annotations

import uuid

import pytest

from lexmeans.operators.words import count_words, tokenize
from lexmeans.plans import corpus as C
from lexmeans.sources.corpus import distinct_lines
from lexmeans.sources.line_store import read_stored_lines, store_lines
from tests.compare import assert_same_rows, duck_records, spark_records
from tests.conftest import tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_counts_from_the_store_equal_plain_counts(spark, duck, scale):
    counts = spark_records(C.word_count_from_store(spark, tables_dir(scale)))
    assert_same_rows(counts, duck_records(duck(scale), C.WORD_COUNT_SQL), ["word"])


def test_copies_in_later_deliveries_count_once_without_moving_text(spark):
    table = f"lines_{uuid.uuid4().hex}"
    first = [(i, f"w{i % 7} same") for i in range(60)] + [(None, "no id"), (3, "w3 same")]
    schema = "line_id long, text string"
    store_lines(spark.createDataFrame(first, schema), table, buckets=5)
    store_lines(spark.createDataFrame([*first[20:], (60, None), (61, "new")], schema), table)
    lines = distinct_lines(read_stored_lines(spark, table), "text")
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "5 out of 5" in plan
    assert lines.count() == 63
    counts = {r.word: r.cnt for r in count_words(tokenize(lines)).collect()}
    assert (counts["same"], counts["new"], counts["id"]) == (60, 1, 1)


def test_an_empty_delivery_makes_an_empty_store(spark):
    table = f"lines_{uuid.uuid4().hex}"
    assert store_lines(spark.createDataFrame([], "line_id long, text string"), table, buckets=3).count() == 0
