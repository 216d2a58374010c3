"""Toxicity scores from weak supervision.

Many voters each look for one thing in a text: a word of the lexicon, a beginning that words
share, or one of these making up a good part of the text.  A voter either speaks for "toxic"
or says nothing.  A generative label model estimates how often each voter is right and which
voters only repeat each other, and turns their votes into the probability that a text is
toxic.  A linear classifier learns those probabilities and scores every text.

Learning reads a bounded number of texts of each label.  Each of them counts for all labelled
rows it was drawn from, so the shares of the labels stay those of the whole table.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmeans.session import stored


WORDS = re.compile(r"[^\W\d_]+").findall
# Lengths of the word beginnings that can be voters; a whole word ends in a mark.
BEGINNINGS = range(3, 9)
WORD_END = "$"
# Shares of a text's words from which a voter speaks; 0 stands for a single occurrence.
SHARES = (0.0, 0.003, 0.01)
REMEMBERED_WORDS = 500_000


class Model(NamedTuple):
    """Voters by their sign (word or beginning), each with one number per share, and weights."""

    voters: dict[str, tuple[int, ...]]
    weights: np.ndarray
    bias: float


def signs(word: str) -> list[str]:
    """What voters can look for in a word."""
    return [word[:n] for n in BEGINNINGS if n < len(word)] + [word + WORD_END]


def spoken(counts: Iterable[tuple[str, int]], words: int) -> Iterator[tuple[str, int]]:
    """The signs and share levels that ``counts`` among ``words`` words reach."""
    for sign, n in counts:
        for level, share in enumerate(SHARES):
            if n >= share * words:
                yield sign, level


def labelled_sample(docs: DataFrame, labels: DataFrame, learn: Column, most: int) -> tuple[DataFrame, tuple[float, float]]:
    """``text, toxic`` of at most ``most`` documents of each label that ``learn`` admits.

    Which documents depends on a hash of the doc_id alone.  Rows without a label are left out.
    Also returns how many admitted documents a clean and a toxic text of the sample stand for.
    """
    admitted = labels.where(learn & F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    sizes = {int(r["toxic"]): r["count"] for r in admitted.groupBy("toxic").count().collect()}
    parts = [
        admitted.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most) for label in (0, 1)
    ]
    chosen = F.broadcast(parts[0].union(parts[1]))
    sample = stored(docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic"), "labelled-sample")
    clean, toxic = (max(sizes.get(label, 0) / most, 1.0) for label in (0, 1))
    return sample, (clean, toxic)


def find_voters(sample: DataFrame, stands_for: tuple[float, float], most: int, least_gain: float) -> pd.DataFrame:
    """Signs that speak for "toxic" in ``sample``: ``sign, level, toxic, clean``, best first.

    A voter's gain is the log-likelihood ratio of its count among toxic and clean texts; those
    below ``least_gain`` could be chance, which depends on the texts really read.  Nine in ten
    of the documents it speaks on are toxic, each text counted for all it ``stands_for``.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = WORDS((text or "").lower())
                counts: Counter = Counter()
                for word, n in Counter(words).items():
                    for sign in signs(word):
                        counts[sign] += n
                seen[toxic].update(spoken(counts.items(), len(words)))
        keys = list(seen[0].keys() | seen[1].keys())
        columns = [[k[0] for k in keys], [k[1] for k in keys], [seen[1][k] for k in keys], [seen[0][k] for k in keys]]
        kinds = [pa.string(), pa.int32(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], ["sign", "level", "toxic", "clean"])

    totals = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    rate = totals.get(1, 0) / max(sum(totals.values()), 1)
    if not 0 < rate < 1:
        return pd.DataFrame({"sign": [], "level": [], "toxic": [], "clean": []})
    share = F.col("toxic") / (F.col("toxic") + F.col("clean"))
    documents = [F.col(label) * size for label, size in zip(("clean", "toxic"), stands_for)]
    gain = F.col("toxic") * F.log(share / rate) + F.when(
        F.col("clean") > 0, F.col("clean") * F.log((1 - share) / (1 - rate))
    ).otherwise(0.0)
    return (
        sample.select("text", "toxic").mapInArrow(count, "sign string, level int, toxic long, clean long")
        .groupBy("sign", "level")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where("toxic > 1")
        .where((documents[1] > 0.9 * (documents[0] + documents[1])) & (share > rate) & (gain > least_gain))
        .orderBy(gain.desc(), "sign", "level")
        .limit(most)
        .toPandas()
    )


class Votes(NamedTuple):
    """Which voters speak on which texts: parallel arrays of text and voter numbers, and the sizes."""

    text: np.ndarray
    voter: np.ndarray
    texts: int
    voters: int

    def per_text(self, of_voters: np.ndarray) -> np.ndarray:
        """Sums ``of_voters`` over the voters that speak on each text."""
        return np.bincount(self.text, of_voters[self.voter], self.texts)

    def per_voter(self, of_texts: np.ndarray) -> np.ndarray:
        """Sums ``of_texts`` over the texts on which each voter speaks."""
        return np.bincount(self.voter, of_texts[self.text], self.voters)

    def together(self, weight: np.ndarray) -> np.ndarray:
        """Summed ``weight`` of the texts on which each two voters speak."""
        sums = np.zeros((self.voters, self.voters))
        for start in range(0, self.texts, 256):
            own = slice(*np.searchsorted(self.text, [start, start + 256]))
            part = np.zeros((256, self.voters))
            part[self.text[own] - start, self.voter[own]] = np.sqrt(weight[self.text[own]])
            sums += part.T @ part
        return sums


def collect_votes(sample: DataFrame, voters: dict[str, tuple[int, ...]], count: int) -> tuple[Votes, np.ndarray]:
    """The votes on every text of ``sample``, a bounded table, and the texts' labels."""

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        read = VoteReader(voters)
        for batch in batches:
            yield pd.DataFrame({"votes": [read(t) for t in batch["text"]], "toxic": batch["toxic"]})

    rows = sample.select("text", F.col("toxic").cast("int")).mapInPandas(vote, "votes array<int>, toxic int").toPandas()
    text = np.repeat(np.arange(len(rows), dtype=np.int32), [len(v) for v in rows["votes"]])
    voter = np.concatenate([np.zeros(0, np.int32), *rows["votes"]]).astype(np.int32)
    return Votes(text, voter, len(rows), count), rows["toxic"].to_numpy()


class VoteReader:
    """Finds the voters that speak on a text."""

    def __init__(self, voters: dict[str, tuple[int, ...]]) -> None:
        self.voters = voters
        self.known: dict[str, tuple[str, ...]] = {}

    def _look_up(self, word: str) -> tuple[str, ...]:
        if len(self.known) >= REMEMBERED_WORDS:
            self.known.clear()
        found = self.known[word] = tuple(s for s in signs(word) if s in self.voters)
        return found

    def __call__(self, text: str | None) -> list[int]:
        words, known = WORDS((text or "").lower()), self.known
        counts: Counter = Counter()
        for word in words:
            found = known.get(word)
            if found is None:
                found = self._look_up(word)
            if found:
                counts.update(found)
        return [n for sign, level in spoken(counts.items(), len(words)) if (n := self.voters[sign][level]) >= 0]


def label_probabilities(votes: Votes, counts: np.ndarray, right: np.ndarray, rate: float, rounds: int = 10) -> np.ndarray:
    """The generative label model: the probability that each text is toxic.

    Text ``i`` counts ``counts[i]`` times, once on average.
    ``right`` is a first guess of how often each voter is right.  Each round weighs the votes
    by those accuracies, discounting voters by their correlation with others among texts of
    one probable label, and estimates the accuracies anew from the probabilities.
    """
    if not votes.voters:
        return np.full(votes.texts, rate)
    prior, fired = np.log(rate / (1 - rate)), votes.per_voter(counts) + 1e-9
    chance = np.full(votes.texts, rate)
    for _ in range(rounds):
        # Among probably toxic texts, two voters that always speak together are one.
        weight = counts * np.maximum(chance, 1e-6)
        mean = votes.per_voter(weight) / weight.sum()
        together = votes.together(weight)
        together -= np.outer(mean * weight.sum(), mean)
        spread = np.sqrt(np.maximum(together.diagonal(), 0)) + 1e-9
        together /= spread[:, None]
        together /= spread
        np.clip(together, 0, 1, out=together)
        together *= together
        np.fill_diagonal(together, 1)
        odds = (np.log(right / (1 - right)) - prior) / together.sum(1)
        chance = 1 / (1 + np.exp(-np.clip(prior + votes.per_text(odds), -30, 30)))
        right = np.clip((votes.per_voter(counts * chance) + 2 * right) / (fired + 2), 0.01, 0.99)
    return chance


def fit_linear(
    votes: Votes, counts: np.ndarray, target: np.ndarray, penalty: float = 1.0, rounds: int = 300
) -> tuple[np.ndarray, float]:
    """Logistic regression on probabilities, by accelerated gradient descent; text ``i`` counts ``counts[i]`` times."""

    def scores(weights: np.ndarray) -> np.ndarray:
        return votes.per_text(weights[:-1]) + weights[-1]

    def sums(of_texts: np.ndarray) -> np.ndarray:
        return np.append(votes.per_voter(of_texts), of_texts.sum())

    ridge = np.full(votes.voters + 1, penalty)
    ridge[-1] = 1e-3
    vector = np.random.default_rng(0).normal(size=votes.voters + 1)
    for _ in range(20):
        vector = sums(counts * scores(vector))
        vector /= np.linalg.norm(vector) + 1e-12
    step = 1 / (0.25 * np.linalg.norm(np.sqrt(counts) * scores(vector)) ** 2 + penalty)
    weights = ahead = np.zeros(votes.voters + 1)
    for k in range(rounds):
        slope = sums(counts * (1 / (1 + np.exp(-np.clip(scores(ahead), -30, 30))) - target)) + ridge * ahead
        new = ahead - step * slope
        ahead = new + k / (k + 3) * (new - weights)
        weights = new
    return weights[:-1], float(weights[-1])


def train(
    docs: DataFrame, labels: DataFrame, learn: Column, most_texts: int = 4000, most_voters: int = 1500, least_gain: float = 5.0
) -> Model:
    """Fits the voters, the label model and the classifier.

    Learns from the rows of ``labels`` (``doc_id, toxic``) that ``learn`` admits, at most
    ``most_texts`` of each label; everything held on the driver is bounded by that and by
    ``most_voters``.  Without texts of both labels there are no voters, and every text gets
    the same low score.
    """
    sample, stands_for = labelled_sample(docs, labels, learn, most_texts)
    found = find_voters(sample, stands_for, most_voters, least_gain)
    voters: dict[str, list[int]] = {}
    for number, (sign, level) in enumerate(zip(found["sign"], found["level"])):
        voters.setdefault(sign, [-1] * len(SHARES))[int(level)] = number
    fixed = {sign: tuple(numbers) for sign, numbers in voters.items()}
    if not fixed:
        return Model({}, np.zeros(0), -3.0)
    votes, labelled = collect_votes(sample, fixed, len(found))
    counts = np.array(stands_for)[labelled]
    rate = float(np.clip(counts @ labelled / counts.sum(), 0.01, 0.5))
    counts /= counts.mean()
    # Half a text of each label is added, so that a voter never seen on clean texts isn't taken for perfect.
    clean, toxic = ((found[label].to_numpy(float) + 0.5) * size for label, size in zip(("clean", "toxic"), stands_for))
    chance = label_probabilities(votes, counts, np.clip(toxic / (toxic + clean), 0.01, 0.99), rate)
    weights, bias = fit_linear(votes, counts, chance)
    return Model(fixed, weights, bias)


def score_texts(docs: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """``docs`` with the toxicity of the whole ``text``, 0 to 1, in a new column ``name``.

    Null, empty and wordless texts get the score of a text on which no voter speaks.  A column
    called ``name`` is replaced; all others stay.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        read, weights, bias = VoteReader(sent.value.voters), sent.value.weights, sent.value.bias
        for batch in batches:
            yield pd.Series([1 / (1 + np.exp(-np.clip(bias + weights[read(t)].sum(), -30, 30))) for t in batch], dtype=float)

    return docs.withColumn(name, score("text"))
