"""Count-file and document jobs against their reference SQL."""

from __future__ import annotations

import pytest

from lexmeans.plans import documents as D
from lexmeans.plans import tallies as T
from tests.compare import assert_same_rows, duck_records, spark_records
from tests.conftest import tables_dir

CASES = [
    (T.read_counts, T.PARSED_COUNTS_SQL, ["tally_id"]),
    (T.tally_quarantine, T.REJECTED_COUNTS_SQL, ["tally_id"]),
    (T.merge_counts, T.MERGED_COUNTS_SQL, ["word"]),
    (T.top_counts, T.TOP_MERGED_COUNTS_SQL, ["rank"]),
    (T.merge_top_counts, T.JOB_TOP_COUNTS_SQL, ["job", "rank"]),
    (T.top_counts_by_day, T.DAY_TOP_COUNTS_SQL, ["day", "rank"]),
    (D.document_word_count, D.DOCUMENT_WORD_COUNT_SQL, ["word"]),
    (D.document_top_words, D.DOCUMENT_TOP_WORDS_SQL, ["rank"]),
    (D.document_top_words_by_lang, D.DOCUMENT_TOP_WORDS_BY_LANG_SQL, ["lang", "rank"]),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, duck, scale, job, sql, key):
    actual = spark_records(job(spark, tables_dir(scale)))
    expected = duck_records(duck(scale), sql)
    assert_same_rows(actual, expected, key)


def test_parsed_and_rejected_cover_every_line(spark, duck):
    d = tables_dir("sf0.01")
    good = T.read_counts(spark, d).count()
    bad = T.tally_quarantine(spark, d).count()
    total = duck_records(duck("sf0.01"), "SELECT count(*) AS n FROM tally_lines")[0]["n"]
    assert good + bad == total


def test_top_counts_ascending(spark):
    counts = [r.cnt for r in T.top_counts(spark, tables_dir("sf0.01")).collect()]
    assert counts == sorted(counts) and len(counts) == 100


def test_upsert_totals(spark, duck):
    d = tables_dir("sf0.01")
    rows = {r.word: r for r in T.upsert_word_totals(spark, d).collect()}
    old = {r.word: r.cnt for r in T.merged_counts(spark, d).collect()}
    from lexmeans.plans.corpus import corpus_word_counts

    added = {r.word: r.cnt for r in corpus_word_counts(spark, d).collect()}
    assert set(rows) == set(old) | set(added)
    for w, r in rows.items():
        assert r.old_cnt == old.get(w, 0) and r.added == added.get(w, 0) and r.cnt == r.old_cnt + r.added
