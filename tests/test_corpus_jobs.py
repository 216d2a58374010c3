"""Corpus jobs against their reference SQL on the stored tables."""

from __future__ import annotations

import pytest

from lexmeans.plans import corpus as C
from tests.compare import assert_same_rows, duck_records, spark_records
from tests.conftest import tables_dir

SCALES = ["sf0.001", "sf0.01", "odd"]

CASES = [
    (C.word_count, C.WORD_COUNT_SQL, ["word"]),
    (C.word_count_job, C.WORD_COUNT_RAW_SQL, ["word"]),
    (C.sort_counts, C.SORTED_VOCABULARY_SQL, ["word"]),
    (C.top_words, C.TOP_WORDS_SQL, ["rank"]),
    (C.top_words_rows_ties, C.TOP_WORDS_ROWS_SQL, ["rank"]),
    (C.write_corpus_counts, C.COUNTED_LINES_SQL, ["line"]),
    (C.word_count_by_file, C.WORD_COUNT_BY_FILE_SQL, ["file_name", "word"]),
    (C.top_words_by_file, C.TOP_WORDS_BY_FILE_SQL, ["file_name", "rank"]),
    (C.top_words_by_lang, C.TOP_WORDS_BY_LANG_SQL, ["lang", "rank"]),
    (C.daily_top_words, C.DAILY_TOP_WORDS_SQL, ["day", "rank"]),
    (C.word_document_frequency, C.WORD_FILE_FREQUENCY_SQL, ["word"]),
    (C.vocabulary_profile, C.LANGUAGE_PROFILE_SQL, ["lang"]),
    (C.file_token_totals, C.FILE_TOTALS_SQL, ["file_name"]),
    (C.approx_top_words, C.FREQUENT_WORDS_SQL, ["word"]),
    (C.redelivery_report, C.REDELIVERY_SQL, ["file_name"]),
    (C.late_lines, C.LATE_LINES_SQL, ["file_name"]),
    (C.read_lines, C.PLAIN_LINES_SQL, ["line_id"]),
    (C.normalize_text, C.NORMALIZED_LINES_SQL, ["line_id"]),
]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, duck, scale, job, sql, key):
    actual = spark_records(job(spark, tables_dir(scale)))
    expected = duck_records(duck(scale), sql)
    assert_same_rows(actual, expected, key)


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_top_words_file_is_ascending(spark, scale, tmp_path):
    out = str(tmp_path / "top")
    C.top_words(spark, tables_dir(scale), out_dir=out).collect()
    lines = spark.read.text(out).collect()
    counts = [int(r.value.split("\t")[1]) for r in lines]
    assert len(lines) == 20 and counts == sorted(counts)
    with pytest.raises(Exception):
        C.top_words(spark, tables_dir(scale), out_dir=out)


def test_word_count_job_files_in_byte_order(spark, tmp_path):
    import glob
    import os

    out = str(tmp_path / "wc")
    C.word_count_job(spark, tables_dir("sf0.01"), out_dir=out).count()
    words = []
    for path in sorted(glob.glob(os.path.join(out, "part-*"))):
        with open(path, encoding="utf-8", newline="\n") as fh:
            words += [line.rstrip("\n").split("\t")[0] for line in fh]
    assert words == sorted(words, key=lambda w: w.encode("utf-8"))
    assert len(words) == len(set(words))


def test_tokenize_positions(spark, duck):
    df = C.tokenize_lines(spark, tables_dir("sf0.001"))
    total = duck_records(duck("sf0.001"), f"SELECT sum(cnt) AS n FROM ({C.WORD_COUNT_SQL})")[0]["n"]
    assert df.count() == total
    assert df.groupBy("line_id", "token_no").count().where("count > 1").count() == 0


def test_approx_distinct_words_within_tolerance(spark, duck):
    est = {r.file_name: r.words_est for r in C.approx_distinct_words(spark, tables_dir("sf0.01")).collect()}
    exact = {
        r["file_name"]: r["words"]
        for r in duck_records(duck("sf0.01"), C.FILE_TOTALS_SQL)
        if r["words"] > 0
    }
    assert est.keys() == exact.keys()
    for f, n in exact.items():
        assert abs(est[f] - n) <= 0.05 * n, (f, est[f], n)


MORE = [
    (C.hourly_word_count, C.HOURLY_WORD_COUNT_SQL, ["window_start", "word"]),
    (C.tokenize_lines, C.TOKENS_SQL, ["line_id", "token_no"]),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql,key", MORE, ids=[c[0].__name__ for c in MORE])
def test_more_jobs_match_sql(spark, duck, scale, job, sql, key):
    assert_same_rows(spark_records(job(spark, tables_dir(scale))), duck_records(duck(scale), sql), key)


def test_upsert_matches_sql(spark, duck):
    from lexmeans.plans import tallies as T

    actual = spark_records(T.upsert_word_totals(spark, tables_dir("sf0.01")))
    assert_same_rows(actual, duck_records(duck("sf0.01"), T.NEW_TOTALS_SQL), ["word"])
