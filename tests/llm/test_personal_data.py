"""Personal data in invented texts: all names, addresses and numbers are made up for the test."""

from __future__ import annotations

import random
import re

from lexmeans.llm.personal_data import KINDS, find_personal_data

PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def _checked(kind, found):
    digits = re.sub("[^0-9]", "", found)
    if kind == "ip":
        return all(int(part) <= 255 for part in found.split("."))
    if kind == "card":
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(v - 9 * (v > 9) for v in doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def plain_spans(text):
    found = [(m.start(), place, m.end()) for place, p in enumerate(PATTERNS) for m in re.finditer(p, text or "") if _checked(KINDS[place], m[0])]
    return [(start, KINDS[place], end) for start, place, end in sorted(found)]


def found_in(spark, texts):
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, kind string, start int").repartition(3)
    found = find_personal_data(df).collect()
    assert len(found) == len(texts)
    return {r.doc_id: [tuple(s) for s in r.spans] for r in found}


def test_plain_spans_equal_the_patterns(spark):
    pick = random.Random(8)
    parts = ["a@b.org", "x_y@", "@", ".", "-", " ", "+", "(", ")", "1.2.3.4", "300.1.1.1", "4111 1111 1111 1111", "4111111111111111", "+1 (212) 555-0100", "7", "12", "é", "😀", "%", "_", "com", "\n", "\u0001"]
    texts = ["".join(pick.choice(parts) for _ in range(pick.randrange(1, 40))) for _ in range(1500)]
    texts += [None, "", "a@b.c_d@e.f", "a@b.c@d.e", "1.2.3.4.5.6.7.8", "x" * 2000, "1" * 2000, "+1" + " " * 500]
    found = found_in(spark, texts)
    for i, text in enumerate(texts):
        assert [s[:3] for s in found[i] if s[3]] == plain_spans(text), text


def test_very_long_texts(spark):
    texts = ["x" * 300_000, "1" * 300_000, "a@b" + ".c" * 100_000, "9 " * 100_000, "+1" + " " * 50_000, "é " * 100_000 + "1.2.3.4"]
    found = found_in(spark, texts)
    assert [[s[:3] for s in found[i]] for i in range(6)] == [[], [], [(0, "email", 200_003)], [], [], [(200_000, "ip", 200_007)]]


def test_wider_forms_are_added_and_ordinary_numbers_are_not(spark):
    plain = [f"mail to ann.{i}@mail.example.com or 10.0.{i}.7, card 4111 1111 1111 1111, call +1 (212) 555-01{i:02}" for i in range(40)]
    other = [f"invoice 8{i:02}1234567890123 of 2024-01-{i % 28 + 1:02}, version 700.1.2.{i}" for i in range(40)]
    wide = ["write to joe (at) example (dot) org today", "4111111111111111 4111111111111111 twice", "phone 212-555-0142 now"]
    found = found_in(spark, plain + other + wide)
    assert all(len(found[i]) == 4 and all(s[3] for s in found[i]) for i in range(40))
    for i, text in enumerate(other, 40):
        assert [s[:3] for s in found[i]] == plain_spans(text)
    assert [s[:4] for s in found[80]] == [(9, "email", 35, False)]
    assert [s[:4] for s in found[81]] == [(0, "card", 16, False), (17, "card", 33, False)]
    assert [s[:4] for s in found[82]] == [(6, "phone", 18, False)]


def test_nothing_and_repeated_ids(spark):
    df = spark.createDataFrame([(1, "a@b.org"), (1, "a@b.org"), (None, "1.2.3.4")], "doc_id long, text string")
    assert sorted(len(r.spans) for r in find_personal_data(df).collect()) == [1, 1, 1]
    assert find_personal_data(df.limit(0)).count() == 0
    assert [r.spans for r in find_personal_data(df.selectExpr("doc_id", "'none' text")).collect()] == [[]] * 3
