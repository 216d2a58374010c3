"""Suggestions for rare words."""

from __future__ import annotations

import random

import pytest

from lexmeans.operators.spelling import one_edit_apart
from lexmeans.plans import vocabulary
from tests.compare import assert_same_rows, duck_records, spark_records
from tests.conftest import tables_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_suggestions_equal_sql(spark, duck, scale):
    found = spark_records(vocabulary.spelling_suggestions(spark, tables_dir(scale)))
    assert found
    assert_same_rows(found, duck_records(duck(scale), vocabulary.SUGGESTIONS_SQL), ["word"])


def test_short_and_long_words_one_edit_apart(spark):
    pick = random.Random(9)
    edited = set()
    bases = ["".join(pick.choice("abé😀") for _ in range(n)) for n in (1, 2, 5, 38, 39, 40, 41, 42, 900, 20_000)]
    for base in bases:
        for _ in range(6):
            i = pick.randrange(len(base))
            edited |= {base[:i] + base[i + 1 :], base[:i] + "x" + base[i + 1 :], base[:i] + "y" + base[i:], base[:i] + "zz" + base[i:]}
    edited = sorted(edited | set(bases))

    def apart(a, b):
        a, b = sorted((a, b), key=len)
        i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a != b and (a[i:] == b[i + 1 :] or (len(a) == len(b) and a[i + 1 :] == b[i + 1 :]))

    words, others = (spark.createDataFrame([(w,) for w in ws], f"{name} string") for name, ws in (("word", bases), ("other", edited)))
    found = {(r.word, r.other) for r in one_edit_apart(words, others).collect()}
    assert found == {(a, b) for a in bases for b in edited if apart(a, b)}
