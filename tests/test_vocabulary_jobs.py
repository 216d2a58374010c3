"""Phrases, keywords, the search index and the daily word count."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from lexmeans.plans import corpus
from lexmeans.plans import incremental as I
from lexmeans.plans import vocabulary as V
from tests.compare import assert_same_rows, duck_records, spark_records
from tests.conftest import tables_dir

CASES = [
    (V.word_pairs, V.WORD_PAIRS_SQL, ["word", "next_word"]),
    (V.file_keywords, V.FILE_KEYWORDS_SQL, ["file_name", "rank"]),
    (V.word_index, V.WORD_INDEX_SQL, ["word", "file_name"]),
    (I.word_count_daily_runs, I.DAILY_RUNS_SQL, ["run_date"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, duck, scale, job, sql, key):
    assert_same_rows(spark_records(job(spark, tables_dir(scale))), duck_records(duck(scale), sql), key)


def test_words_of_a_file_are_dealt_once(spark, tmp_path):
    """Comparing the files of a word needs no shuffle besides those of the lines and the words."""
    made_up = [(1, "f", 1, "a b a"), (1, "f", 1, "a b a"), (2, "f", 5000, "A"), (3, "g", 1, "b"), (4, "g", None, "c"), (5, None, 1, "b"), (6, "h", 1, None)]
    lines = spark.createDataFrame(made_up, "line_id long, file_name string, line_no long, text string")
    lines.write.parquet(str(tmp_path / "corpus_lines.parquet"))
    counts = corpus.word_count_by_file(spark, str(tmp_path))
    assert {tuple(r) for r in counts.collect()} == {("f", "a", 3), ("f", "b", 1), ("g", "b", 1), ("g", "c", 1), (None, "b", 1)}
    plan = counts.groupBy("word").count()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2
    found = {(r.file_name, r.rank, r.word, r.cnt) for r in V.file_keywords(spark, str(tmp_path)).collect()}
    assert found == {("f", 1, "a", 3), ("g", 1, "c", 1)}


def test_one_word_is_found_in_the_written_index(spark, tmp_path):
    index = V.word_index(spark, tables_dir("sf0.001"), str(tmp_path / "index"))
    found = V.find_word(spark, str(tmp_path / "index"), "the")
    assert spark_records(found) and found.count() == index.where("word = 'the'").count()
    assert "EqualTo(word,the)" in found._jdf.queryExecution().toString()


def test_daily_runs_continue_after_a_stop(spark, tmp_path, monkeypatch):
    """Lines made up for the test: a redelivery on a later day, and null text."""
    day = [datetime(2026, 3, d, 12, tzinfo=timezone.utc) for d in (1, 2, 4)]
    rows = [(1, "a b", day[0]), (2, "b c", day[1]), (1, "a b", day[1]), (3, None, day[2]), (4, "c. C", day[2])]
    spark.createDataFrame(rows, "line_id long, text string, arrived_at timestamp").write.parquet(str(tmp_path / "corpus_lines.parquet"))
    state, calls, count_words = str(tmp_path / "state"), [], I.count_words

    def stop_on_second_day(tokens, by=()):
        calls.append(1)
        if len(calls) == 2:
            raise RuntimeError("stopped")
        return count_words(tokens, by)

    monkeypatch.setattr(I, "count_words", stop_on_second_day)
    with pytest.raises(RuntimeError, match="stopped"):
        I.word_count_daily_runs(spark, str(tmp_path), state)
    for _ in range(2):
        runs = I.word_count_daily_runs(spark, str(tmp_path), state).orderBy("run_date").collect()
        assert [tuple(r)[1:] for r in runs] == [(1, 2, 2, 2, 2), (1, 2, 1, 3, 4), (2, 2, 0, 3, 6)]
        assert [r.run_date for r in runs] == [d.date() for d in day]
