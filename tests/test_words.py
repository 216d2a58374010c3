"""Tokenizer, counting and ranking: hand-written cases and properties."""

from __future__ import annotations

from pyspark.sql import functions as F

from lexmeans.operators.ranking import merge_top_counts, sort_counts, top_counts
from lexmeans.operators.words import merge_counts, tokenize, word_count
from lexmeans.sources.count_files import parse_counts


def _words(spark, text, normalized=True):
    df = spark.createDataFrame([(1, text)], "id long, text string")
    return [r.word for r in tokenize(df, "text", ["id"], positions=True, normalized=normalized)
            .orderBy("token_no").collect()]


def test_tokenizer_cases(spark):
    assert _words(spark, "Don't stop-me_now!") == ["don", "t", "stop", "me", "now"]
    assert _words(spark, "Don't stop-me_now!", normalized=False) == ["don't", "stop-me_now!"]
    assert _words(spark, "C++ & a@b.com") == ["c++", "&", "a@b", "com"]
    assert _words(spark, "$4.5m 50%") == ["4", "5m", "50"]
    assert _words(spark, "$4.5m 50%", normalized=False) == ["$4.5m", "50%"]
    assert _words(spark, "a\tb\r\nc") == ["a", "b", "c"]
    assert _words(spark, "a b") == ["a b"]
    assert _words(spark, "a \u0001 b") == ["a", "", "b"]
    assert _words(spark, "a\u000bb") == ["a\u000bb"]
    assert _words(spark, "...") == []
    assert _words(spark, "...", normalized=False) == ["..."]
    assert _words(spark, "") == []
    assert _words(spark, "   ") == []
    assert _words(spark, None) == []


def test_unicode_lowercase(spark):
    assert _words(spark, "İSTANBUL ΟΔΟΣ") == ["i̇stanbul", "οδος"]


def test_counts_sum_to_tokens(spark):
    rows = [(1, "the cat, the hat"), (2, None), (3, "The END."), (4, "x\u0001 \u0001")]
    df = spark.createDataFrame(rows, "id long, text string")
    counts = {r.word: r.cnt for r in word_count(df).collect()}
    assert counts == {"the": 3, "cat": 1, "hat": 1, "end": 1, "x": 1, "": 1}
    assert sum(counts.values()) == tokenize(df).count()


def _counts(spark, rows):
    return spark.createDataFrame(rows, "word string, cnt long")


def test_top_counts_collapses_ties(spark):
    c = _counts(spark, [("a", 5), ("b", 5), ("c", 3), ("d", 3), ("e", 1)])
    got = [tuple(r) for r in top_counts(c, 2).orderBy("cnt").collect()]
    assert got == [(2, "d", 3), (1, "b", 5)]
    got = [(r.word, r.cnt) for r in top_counts(c, 20).orderBy("cnt").collect()]
    assert got == [("e", 1), ("d", 3), ("b", 5)]
    got = {(r.word, r.cnt) for r in top_counts(c, 2, ties="rows").collect()}
    assert got == {("a", 5), ("b", 5)}
    assert top_counts(c.where("cnt > 100"), 20).count() == 0


def test_top_counts_by_group_and_byte_order(spark):
    rows = [("x", "é", 2), ("x", "z", 2), ("x", "Z", 7), ("y", "a", 1), (None, "q", 4)]
    c = spark.createDataFrame(rows, "g string, word string, cnt long")
    got = {(r.g, r.rank, r.word) for r in top_counts(c, 5, ["g"]).collect()}
    # é (0xC3 0xA9) sorts after z in UTF-8 byte order.
    assert got == {("x", 1, "Z"), ("x", 2, "é"), ("y", 1, "a"), (None, 1, "q")}


def test_sharded_top_equals_direct(spark):
    rows = [(f"w{i}", (i * 7919) % 113 + 1) for i in range(400)]
    c = _counts(spark, rows)
    direct = [tuple(r) for r in top_counts(c, 20).collect()]
    shards = c.withColumn("shard", F.length("word") % 3)
    cands = top_counts(shards, 20, ["shard"]).select("word", "cnt")
    assert sorted(tuple(r) for r in merge_top_counts(cands, 20).collect()) == sorted(direct)


def test_merge_counts_any_split(spark):
    c = _counts(spark, [("a", 1), ("a", 2), ("b", 3), ("a", 4)])
    assert {tuple(r) for r in merge_counts(c).collect()} == {("a", 7), ("b", 3)}


def test_sort_counts_positions(spark, tmp_path):
    words = ["b", "", "A", "é", "ab", "a", "z", "Ω", "zz"]
    c = _counts(spark, [(w, 1) for w in words])
    got = [(r.word, r.pos) for r in sort_counts(c, str(tmp_path / "v")).collect()]
    expected = sorted(words, key=lambda w: w.encode("utf-8"))
    assert got == [(w, i + 1) for i, w in enumerate(expected)]


def test_sort_counts_with_one_crowded_prefix(spark, tmp_path):
    # Most words share one long prefix; positions must still be exact and dense.
    words = [f"th{i:05d}" for i in range(3000)] + [f"x{i}" for i in range(50)] + ["", "é"]
    c = _counts(spark, [(w, 1) for w in words]).repartition(7)
    got = [(r.word, r.pos) for r in sort_counts(c, str(tmp_path / "v")).collect()]
    expected = sorted(words, key=lambda w: w.encode("utf-8"))
    assert got == [(w, i + 1) for i, w in enumerate(expected)]


def test_count_line_parser(spark):
    lines = [
        "a\t3\tx", "a", "a\tx", "b\t+4", "c\t-2\r", "d\t 5", "e\t1.5", "f\t",
        "g\t99999999999999999999", "", "  ", "H i\t7", "n\tNaN", "p\t12\r\r", "q\t12\n",
    ]
    df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "id long, line string")
    got = {r.id: (r.word, r.cnt, r.reason) for r in parse_counts(df, keep=("id",)).collect()}
    assert got[0] == ("a", 3, None)
    assert got[1][2] == "no_tab" and got[9][2] == "no_tab" and got[10][2] == "no_tab"
    assert got[2][2] == "bad_count"
    assert got[3] == ("b", 4, None)
    assert got[4] == ("c", -2, None)
    for i in (5, 6, 7, 8, 12, 13, 14):
        assert got[i][2] == "bad_count", lines[i]
    assert got[11] == ("H i", 7, None)


def test_word_count_raw_keeps_punctuation(spark):
    from lexmeans.operators.words import word_count_raw

    df = spark.createDataFrame([("Don't stop-me_now!",), ("don't",)], "text string")
    assert {tuple(r) for r in word_count_raw(df).collect()} == {("don't", 2), ("stop-me_now!", 1)}
