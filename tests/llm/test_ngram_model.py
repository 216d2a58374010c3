"""The trigram model against a count in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest

from lexmeans.llm import ngram_model
from lexmeans.llm.shared_arrays import counts_at, find_keys, save_counts, save_keys

ODD_TEXTS = [None, "", " \n", "one", "one", "ONE two", "x" * 30_000, "a\x85b c,d's 12", "Σίγμας İx"]
START, END = "<start>", "<end>"


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(4)
    return ODD_TEXTS + [" ".join(f"w{int(pick.expovariate(0.2))}" for _ in range(pick.randrange(1, 90))) for _ in range(60)]


def tokens(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^ \t-\r]+", text or "")] + [END]


def discounts(counts):
    return ngram_model._discounts(np.array([sum(c == n for c in counts) for n in (1, 2, 3, 4)]))


def plain_model(texts):
    """The same smoothing, counted with dictionaries."""
    trigrams = Counter()
    for text in texts:
        run = [START, START, *tokens(text)]
        trigrams.update(zip(run, run[1:], run[2:]))
    pairs, words = Counter(), Counter()
    for (_, b, c), n in trigrams.items():
        pairs[b, c] += n if b == START else 1
    for _, c in pairs:
        words[c] += 1
    lost = [discounts(level.values()) for level in (words, pairs, trigrams)]
    after = [defaultdict(list), defaultdict(list)]
    for level, follow in zip((pairs, trigrams), after):
        for gram, n in level.items():
            follow[gram[:-1]].append(n)

    def share(n, seen, lost, lower):
        return (n - lost[min(n, 3)] + sum(lost[min(s, 3)] for s in seen) * lower) / sum(seen) if seen else lower

    def chance(a, b, c):
        single = share(words[c], list(words.values()), lost[0], 1 / (len(words) + 1))
        return share(trigrams[a, b, c], after[1].get((a, b)), lost[2], share(pairs[b, c], after[0].get((b,)), lost[1], single))

    return chance


def test_scores_equal_a_plain_count(spark, texts):
    learnt, others = texts[:50], [*texts[50:], "never seen words", "w1 w2 unseen w1 w2"]
    model = ngram_model.train(spark.createDataFrame([(t, i) for i, t in enumerate(learnt)], "text string, block int"))
    chance = plain_model(learnt)
    every = dict(enumerate([*learnt, *others]))
    found = ngram_model.score_texts(spark.createDataFrame(list(every.items()), "doc_id long, text string"), model).collect()
    assert len(found) == len(every)
    for row in found:
        run = [START, START, *tokens(every[row.doc_id])]
        assert row.n_tokens == len(run) - 2
        assert math.isclose(row.score, sum(math.log10(chance(*gram)) for gram in zip(run, run[1:], run[2:])), rel_tol=1e-9)


def test_probabilities_after_two_words_sum_to_one(spark, texts):
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    model = ngram_model.train(docs)
    last = np.delete(np.arange(model.size + 2, dtype=np.uint64), model.size)  # the start of a text never follows a word
    for first, second in ((model.size, model.size), (model.size, 3), (0, 5), (7, 7), (model.size + 1, 3), (3, model.size + 1)):
        ends = np.uint64(second) << np.uint64(32) | last
        assert math.isclose(ngram_model._probabilities(model, ends, np.full(len(last), first, np.uint64)).sum(), 1, rel_tol=1e-6)


def test_a_model_of_no_texts_scores_any_text(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = ngram_model.score_texts(rows, ngram_model.train(rows.limit(0))).collect()
    assert len(found) == len(texts) and all(r.n_known == 0 and r.score <= 0 for r in found)


def test_files_take_few_bytes_for_each_trigram(spark):
    pick = np.random.default_rng(5)
    texts = [(" ".join(map(str, pick.integers(0, 2000, 1000))),) for _ in range(300)]
    folder = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    earlier = set(folder.glob("ngram-model-*"))
    ngram_model.train(spark.createDataFrame(texts, "text string"))
    (model,) = set(folder.glob("ngram-model-*")) - earlier
    assert 300_000 < sum(f.stat().st_size for f in model.glob("*.npy")) < 20 * 300_000


@pytest.mark.parametrize("size", [0, 1, 2, 1000, 50_000])
def test_short_keys_and_counts_are_found_again(tmp_path, size):
    pick = np.random.default_rng(size)
    keys = np.unique(pick.integers(0, 1 << 35, size, dtype=np.uint64))
    wanted = np.concatenate([keys, keys + np.uint64(1), pick.integers(0, 1 << 36, 1000, dtype=np.uint64)])
    at, known = find_keys(save_keys(str(tmp_path), keys), wanted)
    assert (known == np.isin(wanted, keys)).all() and (keys[at[known]] == wanted[known]).all()
    counts = pick.integers(0, 300, size)
    counts[:1] = 1 << 40
    assert (counts_at(save_counts(str(tmp_path), counts), np.arange(size)) == counts).all()
