"""Jobs that deal the corpus by chunks of files: larger tables get more parts, and chunks don't show in the results."""

from __future__ import annotations

import glob
from datetime import datetime

import pytest

from lexmeans.plans.corpus import file_token_totals
from lexmeans.plans.vocabulary import phrase_search, word_index
from lexmeans.sources import corpus


@pytest.fixture
def tables(spark, tmp_path):
    """Two files whose lines are made up for the test; some come twice, share a number or have no words."""
    texts = ["Lantern", "row PRESS lantern", None, "", "well-", "known known"]
    rows = [(n, f"f{n % 2}", n // 4, texts[n // 2 % 6], datetime(2026, 1, 1, n % 24)) for n in range(240)]
    schema = "line_id long, file_name string, line_no long, text string, written_at timestamp"
    spark.createDataFrame(rows + rows[:50], schema).write.parquet(f"{tmp_path}/corpus_lines.parquet")
    return str(tmp_path)


def test_file_totals_of_small_chunks(spark, tables, monkeypatch):
    whole = sorted(file_token_totals(spark, tables).collect())
    monkeypatch.setattr(corpus, "_LINES_A_CHUNK", 3)
    monkeypatch.setattr(corpus, "_LINES_A_PART", 10)
    assert sorted(file_token_totals(spark, tables).collect()) == whole
    assert [(r.lines, r.wordless_lines, r.tokens, r.words) for r in whole] == [(120, 40, 140, 5)] * 2


@pytest.mark.parametrize("job", [word_index, phrase_search])
def test_an_index_gets_more_files_with_more_lines(spark, tables, tmp_path, monkeypatch, job):
    place = "out_dir" if job is word_index else "index_dir"
    whole = sorted(job(spark, tables, **{place: f"{tmp_path}/whole"}).collect())
    monkeypatch.setattr(corpus, "_LINES_A_CHUNK", 3)
    monkeypatch.setattr(corpus, "_LINES_A_PART", 10)
    dealt = []
    monkeypatch.setattr("pyspark.sql.classic.dataframe.DataFrame.repartitionByRange", _noting(dealt))
    assert sorted(job(spark, tables, **{place: f"{tmp_path}/parts"}).collect()) == whole != []
    assert 30 in dealt and glob.glob(f"{tmp_path}/parts/part-*")


def _noting(dealt: list):
    from pyspark.sql.classic.dataframe import DataFrame

    deal = DataFrame.repartitionByRange

    def noted(self, parts, *columns):
        dealt.append(parts)
        return deal(self, parts, *columns)

    return noted
