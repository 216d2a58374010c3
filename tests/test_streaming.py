"""Streaming jobs on small landing files built here, including a stop and a restart."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from lexmeans.operators.ranking import top_counts
from lexmeans.operators.words import word_count
from lexmeans.plans.incremental import count_arrivals, word_count_checkpointed
from lexmeans.streaming import corpus_stream as S

T0 = datetime(2026, 3, 10, 8, 0, 0)


def _rows():
    # Made-up lines: a redelivered copy (id 2), a line written long before it arrived
    # (id 5), null and blank text.
    def row(i, text, written_h, arrived_h):
        return (i, "shelf/a.txt", i, "en", text, T0 + timedelta(hours=written_h), T0 + timedelta(hours=arrived_h))

    first = [row(1, "The cat, the hat.", 0, 0), row(2, "A cat\r", 0, 0.5), row(3, None, 1, 1), row(4, "   ", 1, 1)]
    second = [row(2, "A cat\r", 0, 0.5), row(5, "late THE line", 0, 30), row(6, "hat & co", 3, 3)]
    return first, second


def _stage(spark, folder, rows):
    spark.createDataFrame(rows, S.CORPUS_SCHEMA).coalesce(1).write.parquet(folder)


def _batch(spark, rows):
    df = spark.createDataFrame(rows, S.CORPUS_SCHEMA).select("line_id", "text").distinct()
    return {r.word: r.cnt for r in word_count(df, "text").collect()}


def test_ingest_and_counts_survive_restart(spark, tmp_path):
    first, second = _rows()
    landing = tmp_path / "landing"
    _stage(spark, str(landing / "p1"), first)
    lines, ck, changes, top = (str(tmp_path / n) for n in ("lines", "ck-lines", "changes", "top"))
    S.ingest_lines(spark, f"{landing}/*", lines, ck)
    S.running_word_counts(spark, f"{landing}/*", changes, str(tmp_path / "ck-counts"))
    S.running_top_words(spark, f"{landing}/*", top, str(tmp_path / "ck-top"), n=3)
    assert S.latest_counts(spark, changes).where(F.col("word") == "cat").first().cnt == 2
    _stage(spark, str(landing / "p2"), second)
    S.ingest_lines(spark, f"{landing}/*", lines, ck)
    S.running_word_counts(spark, f"{landing}/*", changes, str(tmp_path / "ck-counts"))
    S.running_top_words(spark, f"{landing}/*", top, str(tmp_path / "ck-top"), n=3)

    stored = spark.read.schema(S.CORPUS_SCHEMA).parquet(lines)
    assert sorted(r.line_id for r in stored.collect()) == [1, 2, 3, 4, 5, 6]
    expected = _batch(spark, first + second)
    assert {r.word: r.cnt for r in S.latest_counts(spark, changes).collect()} == expected
    counts = spark.createDataFrame(list(expected.items()), "word string, cnt long")
    assert sorted(tuple(r) for r in S.latest_top(spark, top).collect()) == sorted(
        tuple(r) for r in top_counts(counts, 3).collect()
    )


def test_watermark_drops_lines_after_their_hour_closed(spark, tmp_path):
    first, second = _rows()
    by_id = {r[0]: r for r in second}
    landing = tmp_path / "landing"
    out, ck = str(tmp_path / "hourly"), str(tmp_path / "ck")
    # Batch 1: hours 0-1; batch 2: a line written at hour 3 moves the watermark to hour 1;
    # batch 3: a line written at hour 0 arrives after hour 0 has closed and is dropped.
    for name, rows in (("p1", first), ("p2", [by_id[6]]), ("p3", [by_id[5]])):
        _stage(spark, str(landing / name), rows)
        S.hourly_counts_with_watermark(spark, f"{landing}/*", out, ck)
    rows = spark.read.schema("window_start timestamp, word string, cnt bigint").parquet(out).collect()
    assert not any(r.word == "late" for r in rows)
    assert all(r.window_start == T0 for r in rows)
    assert {r.word: r.cnt for r in rows} == {"the": 2, "cat": 2, "hat": 1, "a": 1}


def test_incremental_count_counts_each_line_once(spark, tmp_path):
    first, second = _rows()
    state = str(tmp_path / "state")
    count_arrivals(spark.createDataFrame(first, S.CORPUS_SCHEMA), [], f"{state}/1", 1)
    count_arrivals(spark.createDataFrame(second, S.CORPUS_SCHEMA), [f"{state}/1"], f"{state}/2", 2)
    got = {r.word: r.cnt for r in spark.read.parquet(f"{state}/2/totals").collect()}
    assert got == _batch(spark, first + second)
    assert spark.read.parquet(f"{state}/2/ids").count() == 2


def test_checkpointed_count_goes_on_after_a_stop(spark, tmp_path):
    first, second = _rows()
    tables, state = tmp_path / "tables", tmp_path / "state"
    spark.createDataFrame(first + second, S.CORPUS_SCHEMA).write.parquet(str(tables / "corpus_lines.parquet"))
    cut = T0 + timedelta(hours=2)
    # A run that was stopped after its ids were written.
    (state / "run-1-stopped" / "ids").mkdir(parents=True)
    for _ in range(2):
        counts = word_count_checkpointed(spark, str(tables), str(state), cut)
        assert {r.word: r.cnt for r in counts.collect()} == _batch(spark, first + second)
    assert len(list(state.glob("run-*"))) == 3
