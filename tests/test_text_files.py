"""File readers and writers: exact round trips and malformed lines."""

from __future__ import annotations

import pytest

from lexmeans.operators.ranking import top_words
from lexmeans.sources.vectors import write_centroids


def _write(path, name, text):
    path.mkdir(parents=True, exist_ok=True)
    (path / name).write_bytes(text.encode("utf-8"))


def test_top_words_operator(spark):
    df = spark.createDataFrame([("b b a",), ("a c",), ("c",)], "text string")
    got = [tuple(r) for r in top_words(df, "text", 5).orderBy("rank").collect()]
    assert got == [(1, "c", 2)]
    got = [tuple(r) for r in top_words(df, "text", 5, ties="rows").orderBy("rank").collect()]
    assert got == [(1, "a", 2), (2, "b", 2), (3, "c", 2)]
