"""The longest passages that files share."""

from __future__ import annotations

import random

import pytest

from lexmeans.operators import passages
from lexmeans.operators.passages import longest_shared_passages
from lexmeans.plans import vocabulary
from lexmeans.session import stored
from tests.compare import assert_same_rows, duck_records, spark_records
from tests.conftest import tables_dir

LINES = "line_id long, file_name string, line_no long, text string"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_passages_equal_sql(spark, duck, scale):
    found = spark_records(vocabulary.repeated_passages(spark, tables_dir(scale)))
    assert found
    assert_same_rows(found, duck_records(duck(scale), vocabulary.REPEATED_PASSAGES_SQL), ["file_name"])


def test_passages_equal_a_search_of_all_runs(spark):
    pick = random.Random(8)
    source = [pick.choice("abcdefgh") for _ in range(60)]
    files = {}
    for name in range(12):
        start, size = pick.randrange(50), pick.randrange(1, 30)
        files[f"f{name}"] = [pick.choice("abc") for _ in range(pick.randrange(9))] + source[start : start + size] + [pick.choice("xyz")]
    files["alone"] = ["only", "here"]
    lines, starts = [], {}
    for name, words in files.items():
        at = 0
        while at < len(words):
            size = pick.randrange(1, 6)
            starts[name] = starts.get(name, []) + [len(lines)] * len(words[at : at + size])
            lines.append((len(lines), name, len(lines), ", ".join(words[at : at + size])))
            at += size
    lines += [(900, None, 1, "a b c d"), (901, "alone", 999, None), (902, "empty", 1, "")]
    expected = {}
    runs = {n: {tuple(w[i:j]) for i in range(len(w)) for j in range(i + 1, len(w) + 1)} for n, w in files.items()}
    for name, words in files.items():
        for i in range(len(words)):
            for j in range(i + 1, len(words) + 1):
                spread = sum(tuple(words[i:j]) in r for r in runs.values())
                if spread > 1 and j - i > expected.get(name, (0,))[0]:
                    expected[name] = (j - i, starts[name][i], " ".join(words[i:j]), spread)
    found = {r.file_name: (r.words, r.line_no, r.passage, r.files) for r in longest_shared_passages(spark.createDataFrame(lines, LINES)).collect()}
    assert found == expected
    assert longest_shared_passages(spark.createDataFrame([], LINES)).count() == 0


@pytest.mark.parametrize("few", [0, 1 << 20])
def test_passages_across_the_borders_of_tasks(spark, monkeypatch, few):
    """Passages of every length, from files that are hashed a few words at a time and compared in many parts."""
    monkeypatch.setattr(passages, "_BLOCK", 5)
    monkeypatch.setattr(passages, "_WORDS_A_PART", 100)
    monkeypatch.setattr(passages, "_FEW_HASHES", few)
    lines, expected = [], {}
    for size in range(1, 36):
        shared = [f"s{size}n{i}" for i in range(size)]
        for copy in range(2):
            name = f"{size}-{copy}"
            words = [f"b{size}c{copy}n{i}" for i in range(copy * size % 7)] + shared + [f"a{size}c{copy}"]
            cut = size // 2 + copy
            lines += [(len(lines), name, 1, " ".join(words[:cut])), (len(lines) + 1, name, 2, " ".join(words[cut:]))]
            expected[name] = (size, 1 if words.index(shared[0]) < cut else 2, " ".join(shared), 2)
    found = longest_shared_passages(spark.createDataFrame(lines, LINES)).collect()
    assert {r.file_name: (r.words, r.line_no, r.passage, r.files) for r in found} == expected


def test_few_runs_are_kept_of_files_that_share_little(spark, monkeypatch):
    """Frequent words stand in all files here, but only one passage of ten words does in two."""
    kept = []

    def counted(rows, label):
        kept.append((label, (out := stored(rows, label)).count()))
        return out

    monkeypatch.setattr(passages, "stored", counted)
    pick = random.Random(3)
    passage = " ".join(f"p{i}" for i in range(10))
    texts = [" ".join(pick.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(2000)) for _ in range(2)]
    lines = [(i, f"f{i}", 1, f"{text} {passage}") for i, text in enumerate(texts)]
    found = longest_shared_passages(spark.createDataFrame(lines, LINES)).collect()
    assert [(r.words, r.passage, r.files) for r in found] == [(10, passage, 2)] * 2
    assert max(n for label, n in kept if label in ("kept-runs", "shared-runs", "longest-runs")) < 50


def test_runs_are_dealt_before_they_are_compared(spark, monkeypatch):
    """No task gathers the different runs of all that it reads."""
    plans = []

    def noted(rows, label):
        if label == "shared-hashes":
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
        return stored(rows, label)

    monkeypatch.setattr(passages, "stored", noted)
    lines = [(i, f"f{i}", 1, "a b c d e f g h i") for i in range(2)]
    assert longest_shared_passages(spark.createDataFrame(lines, LINES)).count() == 2
    (plan,) = plans
    compared, dealt = plan.split("Exchange hashpartitioning(hash")
    assert "HashAggregate" in compared and "HashAggregate" not in dealt
