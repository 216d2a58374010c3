"""The Spark tokenizer and vector parser against plain-Python statements of their rules."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from lexmeans.functions.text import PUNCTUATION
from lexmeans.operators.words import tokenize

ALPHABET = (
    "abcXYZ019 \t\n\r\f\x0b\x01\x00\xa0\u200b"
    + PUNCTUATION
    + "éÉçÇüÜßΣσςİıΩω&@+{}~`"
)


def python_words(text: str | None) -> list[str]:
    if text is None:
        return []
    lowered = text.lower().translate(str.maketrans(PUNCTUATION, " " * len(PUNCTUATION)))
    pieces = re.findall(r"[^ \t\n\r\f]+", lowered)
    return [p.strip("".join(chr(c) for c in range(0x21))) for p in pieces]


@settings(max_examples=4, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=40)), min_size=1, max_size=150))
def test_tokenizer_matches_python(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    got: dict = {}
    for r in tokenize(df, "text", ["id"], positions=True).collect():
        got.setdefault(r.id, []).append((r.token_no, r.word))
    for i, text in enumerate(texts):
        words = [w for _, w in sorted(got.get(i, []))]
        assert words == python_words(text), repr(text)


VECTOR_ALPHABET = "0123456789+-.eEdDfF, \t\rxN"


@settings(max_examples=4, deadline=None)
@given(st.lists(st.text(alphabet=VECTOR_ALPHABET, max_size=24), min_size=1, max_size=200))
def test_vector_parser_matches_python(spark, lines):
    from lexmeans.functions.vectors import parse_vector_column
    from tests.reference_kmeans import parse_line

    df = spark.createDataFrame(list(enumerate(lines)), "id long, value string")
    got = {r.id: (r.status, r.features) for r in parse_vector_column(df, "value", ["id"]).collect()}
    for i, line in enumerate(lines):
        assert got[i] == parse_line(line), repr(line)
