"""Distances between sources, compared with a plain statement of the same sums."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from lexmeans.llm.source_divergence import compare_sources

SCHEMA = "text string, lang string, source string, place string, value long"


def expected(rows, least_docs=3, most_terms=200):
    counts, docs, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source, *_ in rows:
        lang, source = lang or "", source or ""
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang, source].update(terms)
        docs[lang].update(set(terms))
        sources[lang].add(source)
    out = set()
    for lang, names in sources.items():
        kept = [t for t, n in docs[lang].items() if n >= least_docs]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 1) // (total + len(kept)) for t in kept}

        own = {s: shares(counts[lang, s]) for s in names}
        everywhere = shares(sum((counts[lang, s] for s in names), Counter()))
        for s in names:
            pairs = [(-sum((own[s][t] - own[o][t]) ** 2 // own[o][t] for t in kept), o.encode()) for o in names if o != s]
            risen = [t for t in kept if counts[lang, s][t] and own[s][t] > everywhere[t]]
            terms = [(-((own[s][t] - everywhere[t]) ** 2 // everywhere[t]), t.encode()) for t in risen]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:most_terms])):
                out |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return out


def check(spark, rows, **kw):
    found = compare_sources(spark.createDataFrame(rows, SCHEMA).repartition(3), **kw)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected(rows, **kw))


def test_odd_rows(spark):
    words = "one ONE two,two Über ÜBER x\u0085y 1a2b"
    rows = [
        (words, "en", "a", "p", 1), (words, "en", "a", "p", 1), (words + " three", "en", "b", None, 2), (None, "en", "c", None, None),
        ("", "de", "only", None, None), ("rare", "fr", "a", None, None), ("rare", "fr", "b", None, None),
        ("word " * 50_000, None, None, None, None), ("word", None, "z", None, None), ("word other", None, None, None, None),
    ]
    check(spark, rows)
    assert compare_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_many_sources_and_terms(spark):
    """More sources and terms than one block holds, and sources with words of their own."""
    pick = random.Random(5)
    rows = []
    for i in range(900):
        source = i % 70 if i % 3 else 0
        words = [f"{chr(97 + source % 26)}{'abcdefghij'[pick.randrange(10)]}" if pick.random() < 0.5 else _spelled(int(pick.paretovariate(0.4)) % 3000) for _ in range(60)]
        rows.append((" ".join(words), "en", f"s{source}", None, None))
    check(spark, rows, least_docs=2, most_terms=20)


def _spelled(number: int) -> str:
    return "".join(chr(97 + int(d)) for d in str(number)) + "q"
