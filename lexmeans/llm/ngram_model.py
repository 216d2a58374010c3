"""A trigram language model with interpolated modified Kneser-Ney smoothing.

Spark counts words, then runs of three words over the whole corpus.  The counts lie in the shared
folder as sorted arrays: word hashes, and n-grams of the words' numbers.  Frequent words have low
numbers, which makes n-grams short when compressed.  Workers map the files into memory and look up all n-grams of a batch of texts at once.

A trigram seen ``c`` times loses a discount that depends on ``c`` (1, 2, or more); what the
trigrams after two words lose together goes to all words by the pair model, and what its pairs
lose goes to all words by the single-word model.  A pair counts once for each different word
before it (at the start of a text, where none stands before it, once for each text), and a word
once for each different word before it.

The parts of the model are cut by pairs of words, so the most frequent word is spread over all of
them.  A part holds what follows its pairs, with the totals.  How many words stand before a pair is
summed by the last two words of the trigrams, and kept with the same pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmeans.llm.shared_arrays import counts_at, find_keys, open_array, pack, save_array, save_counts, save_keys, unpack
from lexmeans.llm.word_hashes import hashed_words, mixed
from lexmeans.session import new_output_dir, stored

TEXT_END = np.uint64(0x5DEECE66D1234567)
# N-grams held by a task before it passes them on, and aimed at for each part of the model.
HELD = 2_000_000
# Word numbers in one file of totals by word.
RUN = 1 << 16
LOW = np.uint64(0xFFFFFFFF)
HALF = np.uint64(32)


class WordFile(NamedTuple):
    """The words of a range of hashes."""

    first: int  # hash
    numbers: np.ndarray  # for each magnitude of counts, the number of its first word here
    hashes: str
    counts: str
    places: str  # of each word among those of its magnitude


class Model(NamedTuple):
    """Paths and totals; small, whatever the size of the corpus."""

    words: list[WordFile]
    follows: dict[int, list[list[str]]]  # part: pairs, totals of what follows them, trigrams, their counts
    before: dict[int, list[list[str]]]  # part: counts of the same pairs, other pairs at the end of texts, their counts
    runs: dict[int, str]  # for RUN word numbers: different words before each, totals of the pairs after it
    tokens: int
    size: int
    discounts: tuple[tuple[float, ...], ...]  # of words, pairs and trigrams
    kinds: int  # different pairs
    parts: int
    word_rest: float


def tokens_of(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes with an end token after each text, and the texts' bounds among them."""
    for _, hashes, bounds in hashed_words(texts):
        yield np.insert(hashes, bounds[1:], TEXT_END), bounds + np.arange(len(bounds))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[starts], np.add.reduceat(counts[order], starts) if len(keys) else counts


def _found(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each of ``wanted`` stands in the sorted ``keys``, and whether it does."""
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def _magnitude(counts: np.ndarray) -> np.ndarray:
    """0 for the largest counts, one more for each halving."""
    return 64 - np.frexp(counts.astype(np.float64))[1]


def _count_words(docs: DataFrame, folder: str) -> tuple[list[WordFile], int, int]:
    """Files of word hashes and counts, the number of different words, and of all."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)

        def sent() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["word", "n"])

        for batch in batches:
            for tokens, _ in tokens_of(batch.column(0)):
                new, n = np.unique(tokens, return_counts=True)
                keys, counts = _summed(np.concatenate([keys, new]), np.concatenate([counts, n]))
                if len(keys) > HELD:
                    yield sent()
                    keys, counts = keys[:0], counts[:0]
        yield sent()

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [np.concatenate(c) for c in zip(*([c.to_numpy() for c in b.columns] for b in batches if b.num_rows))]
        if columns:
            magnitude = _magnitude(columns[1])
            sizes, order = np.bincount(magnitude, minlength=65), np.argsort(magnitude, kind="stable")
            places = np.empty(len(order), np.uint32)
            places[order] = np.arange(len(order)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            row = [[int(columns[0][0])], [sizes.tolist()], [int(columns[1].sum())], *([save_array(folder, c)] for c in (*columns, places))]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, row)), ["first", "sizes", "tokens", "keys", "counts", "places"])

    counted = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    files = counted.repartitionByRange("word").sortWithinPartitions("word")
    rows = sorted(files.mapInArrow(save, "first long, sizes array<long>, tokens long, keys string, counts string, places string").collect())
    sizes = np.array([r["sizes"] for r in rows], np.int64).reshape(-1, 65)
    # Words are numbered by magnitude, then by file.
    ends = np.cumsum(sizes.T).reshape(65, -1).T
    words = [WordFile(r["first"], n, r["keys"], r["counts"], r["places"]) for r, n in zip(rows, ends - sizes)]
    return words, int(sizes.sum()), sum(r["tokens"] for r in rows)


def word_numbers(words: list[WordFile], hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The number of each word (``size + 1`` if unknown) and its count."""
    wanted, back = np.unique(hashes.view(np.int64), return_inverse=True)
    found, seen = np.full(len(wanted), size + 1, np.uint64), np.zeros(len(wanted), np.int64)
    edges = np.searchsorted(wanted, [w.first for w in words]).tolist() + [len(wanted)]
    for file, a, b in zip(words, edges, edges[1:]):
        at, known = _found(open_array(file.hashes), wanted[a:b])
        at = at[known]
        seen[a:b][known] = counts = open_array(file.counts)[at]
        found[a:b][known] = file.numbers[_magnitude(counts)] + open_array(file.places)[at]
    return found[back], seen[back]


def _discounts(kinds: np.ndarray) -> tuple[float, ...]:
    """Discounts for counts 0, 1, 2 and more, from how many things were seen 1 to 4 times."""
    n1, n2, n3, n4 = (max(float(k), 1e-9) for k in kinds)
    if min(kinds[:2]) == 0:
        return (0.0, 0.5, 0.5, 0.5)
    y = n1 / (n1 + 2 * n2)
    wanted = (1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3 if kinds[2] else 1.5)
    return (0.0, *(float(np.clip(d, 0.05, c - 0.05)) for c, d in enumerate(wanted, 1)))


def _grams_of(numbers: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each token with the one before it as one value, and the token before those.

    Before a text stands the number ``size``, as often as needed.
    """

    def shifted(values: np.ndarray) -> np.ndarray:
        before = np.concatenate([[np.uint64(size)], values[:-1]]).astype(np.uint64)
        before[bounds[:-1]] = size
        return before

    before = shifted(numbers)
    return before << HALF | numbers, shifted(before)


def _keyed(pairs: np.ndarray, others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ``pairs``, sorted, and for each trigram its pair's place among them with its other word."""
    different, place = np.unique(pairs, return_inverse=True)
    return different, place.astype(np.uint64) << HALF | others


def _dense(keys: np.ndarray, size: int) -> np.ndarray:
    """``keys`` of two halves, the lower a word number, in the same order but without gaps between upper halves."""
    return (keys >> HALF) * np.uint64(size + 2) + (keys & LOW)


def _part(pairs: np.ndarray, parts: int) -> np.ndarray:
    return (mixed(pairs) % np.uint64(parts)).astype(np.int64)


def _by_part(pairs: np.ndarray, parts: int) -> list[np.ndarray]:
    """For each part the places of its ``pairs``, in their order."""
    part = _part(pairs, parts).astype(np.min_scalar_type(parts))
    order = np.argsort(part, kind="stable")
    return np.split(order, np.searchsorted(part[order], np.arange(1, parts)))


def _totals(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums by key: the counts, and how many of them are 1, 2, and more."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.stack([np.add.reduceat(x.astype(np.int64), starts) for x in (counts, counts == 1, counts == 2, counts > 2)], axis=1)


def _packed_totals(keys: Iterable[np.ndarray], totals: np.ndarray) -> bytes:
    """Totals may exceed 32 bits, so their upper halves go along."""
    return pack(*keys, *(totals.T & 0xFFFFFFFF), *(totals.T >> 32))


def _unpacked_totals(block: bytes, keys: int) -> tuple[list[np.ndarray], np.ndarray]:
    columns = [c.astype(np.int64) for c in unpack(block, keys + 8)]
    return columns[:keys], np.stack([a + (b << 32) for a, b in zip(columns[keys : keys + 4], columns[keys + 4 :])], axis=1)


def _narrow(counts: np.ndarray) -> np.ndarray:
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))


def _kinds(counts: np.ndarray) -> list[int]:
    """How many counts are 1, 2, 3, 4, and more than 2."""
    return [*(int((counts == c).sum()) for c in (1, 2, 3, 4)), int((counts > 2).sum())]


def train(docs: DataFrame) -> Model:
    """Counts the model over the whole ``text`` of all rows; null is an empty text."""
    spark = docs.sparkSession
    folder = new_output_dir(spark, "ngram-model")
    words, size, tokens = _count_words(docs, folder)
    if not tokens:
        return Model([], {}, {}, {}, 0, 0, (_discounts(np.zeros(4)),) * 3, 0, 1, 1.0)
    parts = max(spark.sparkContext.defaultParallelism, -(-tokens // HELD))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sent(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            ends, firsts = (np.concatenate(c) for c in zip(*held))
            pairs, keys = _keyed(firsts << HALF | ends >> HALF, ends & LOW)
            keys, counts = np.unique(keys, return_counts=True)
            pairs = pairs[(keys >> HALF).astype(np.int64)]
            blocks = []
            for own in _by_part(pairs, parts):
                pair = pairs[own]
                blocks.append(pack(np.diff(pair >> HALF, prepend=np.uint64(0)), pair & LOW, keys[own] & LOW, counts[own]))
            return pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), pa.array(blocks, pa.binary())], ["part", "block"])

        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for hashes, bounds in tokens_of(batch.column(0)):
                held.append(_grams_of(word_numbers(words, hashes, size)[0], bounds, size))
                if sum(len(ends) for ends, _ in held) > HELD:
                    yield sent(held)
                    held = []
        if held:
            yield sent(held)

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        """Saves what follows the pairs of a part, and sends each trigram's last two words to their part."""
        columns = []
        for block in table.column("block").to_pylist():
            first, second, last, n = unpack(block, 4)
            columns.append((np.cumsum(first, dtype=np.uint64) << HALF | second, last.astype(np.uint64), n.astype(np.int64)))
        pairs, lasts, counts = (np.concatenate(c) for c in zip(*columns))
        own_part, files, kinds, blocks = key[0].as_py(), None, None, [None] * parts
        if len(pairs):
            pairs, keys = _keyed(pairs, lasts)
            keys, counts = _summed(keys, counts)
            place, totals = _totals(keys >> HALF, counts)
            files = [save_keys(folder, _dense(pairs, size)), save_counts(folder, totals), save_keys(folder, _dense(keys, size)), save_counts(folder, counts)]
            kinds = _kinds(counts)
            middle = pairs[(keys >> HALF).astype(np.int64)] & LOW
            ends, before = _summed(middle << HALF | keys & LOW, np.where(middle == size, counts, 1))
            for part, own in enumerate(_by_part(ends, parts)):
                end, n = ends[own], before[own]
                blocks[part] = pack(np.diff(end >> HALF, prepend=np.uint64(0)), end & LOW, n & 0xFFFFFFFF, n >> 32)
        rows = range(parts)
        columns = [
            pa.array(rows, pa.int64()), pa.array(blocks, pa.binary()),
            pa.array([files if p == own_part else None for p in rows], pa.list_(pa.list_(pa.string()))),
            pa.array([kinds if p == own_part else None for p in rows], pa.list_(pa.int64())),
        ]
        return pa.table(columns, names=["part", "block", "follows", "trigrams"])

    def merge_pairs(key: tuple, table: pa.Table) -> pa.Table:
        """Saves how many words stand before the pairs of a part, and totals by single words."""
        columns = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        for block in table.column("block").drop_null().to_pylist():
            middle, last, n, more = unpack(block, 4)
            columns.append((np.cumsum(middle, dtype=np.uint64) << HALF | last, n.astype(np.int64) + (more.astype(np.int64) << 32)))
        ends, counts = _summed(*(np.concatenate(c) for c in zip(*columns)))
        follows, trigrams = (next(iter(table.column(c).drop_null().to_pylist()), None) for c in ("follows", "trigrams"))
        keys = _dense(ends, size)
        at, known = find_keys(follows[0], keys) if follows else (np.zeros(len(keys), np.int64), np.zeros(len(keys), bool))
        shared = np.zeros(len(open_array(follows[0][1])) if follows else 0, np.int64)
        shared[at[known]] = counts[known]
        before = [save_counts(folder, shared), save_keys(folder, keys[~known]), save_counts(folder, counts[~known])]
        runs = []
        firsts, totals = _totals(ends >> HALF, counts)
        lasts, n = np.unique(ends & LOW, return_counts=True)
        edges = np.arange(0, size + 1 + RUN, RUN, dtype=np.uint64)
        a, b = np.searchsorted(firsts, edges), np.searchsorted(lasts, edges)
        for i in range(len(edges) - 1):
            own, others = slice(a[i], a[i + 1]), slice(b[i], b[i + 1])
            runs.append({"before": _packed_totals((firsts[own] % RUN,), totals[own]), "last": pack(lasts[others] % RUN, n[others])})
        types = [pa.int64(), *[pa.list_(pa.list_(pa.string()))] * 2, pa.list_(pa.list_(pa.int64()))]
        types.append(pa.list_(pa.struct([("before", pa.binary()), ("last", pa.binary())])))
        row = [key[0].as_py(), follows, before, [_kinds(counts), trigrams or [0] * 5, [len(ends)]], runs]
        return pa.table([pa.array([v], t) for v, t in zip(row, types)], names=["part", "follows", "before", "kinds", "runs"])

    merged = stored(
        docs.select("text")
        .mapInArrow(count, "part int, block binary")
        .groupBy("part")
        .applyInArrow(merge, "part long, block binary, follows array<array<string>>, trigrams array<long>")
        .groupBy("part")
        .applyInArrow(
            merge_pairs,
            "part long, follows array<array<string>>, before array<array<string>>, kinds array<array<long>>, runs array<struct<before: binary, last: binary>>",
        ),
        "merged-ngrams",
    )

    def merge_run(key: tuple, table: pa.Table) -> pa.Table:
        sums = np.zeros((RUN, 5), np.int64)
        for block in table.column("block").to_pylist():
            (before,), totals = _unpacked_totals(block["before"], 1)
            sums[before, 1:] += totals
            last, n = unpack(block["last"], 2)
            sums[last, 0] += n
        return pa.table({"run": pa.array([key[0].as_py()], pa.int64()), "file": [save_array(folder, _narrow(sums))], "kinds": [_kinds(sums[:, 0])]})

    grams = merged.drop("runs").collect()
    runs = merged.select(F.posexplode("runs").alias("run", "block")).groupBy("run").applyInArrow(merge_run, "run long, file string, kinds array<long>").collect()
    words_seen, pairs_seen, trigrams_seen = (
        np.sum(k, axis=0) for k in ([r["kinds"] for r in runs], [r["kinds"][0] for r in grams], [r["kinds"][1] for r in grams])
    )
    discounts = tuple(_discounts(k[:4]) for k in (words_seen, pairs_seen, trigrams_seen))
    kinds = sum(r["kinds"][2][0] for r in grams)
    return Model(
        words, {r["part"]: r["follows"] for r in grams if r["follows"]}, {r["part"]: r["before"] for r in grams},
        {r["run"]: r["file"] for r in runs}, tokens, size, discounts, kinds, parts,
        float(np.dot(discounts[0][1:], words_seen[[0, 1, 4]]) / kinds),
    )


def _by_word(model: Model, numbers: np.ndarray) -> np.ndarray:
    out = np.zeros((len(numbers), 5), np.int64)
    run, place = np.divmod(numbers.astype(np.int64), RUN)
    order = np.argsort(run.astype(np.min_scalar_type(int(run.max(initial=0)))), kind="stable")
    different, starts = np.unique(run[order], return_index=True)
    for r, own in zip(different.tolist(), np.split(order, starts[1:])):
        if r in model.runs:
            out[own] = np.asarray(open_array(model.runs[r]))[place[own]]
    return out


def _interpolated(counts: np.ndarray, totals: np.ndarray, discounts: tuple[float, ...], lower: np.ndarray) -> np.ndarray:
    """Discounted shares of the totals, with the rest dealt by ``lower``; only that where nothing was seen."""
    lost = np.array(discounts)
    shares = counts - lost[np.minimum(counts, 3)] + totals[:, 1:] @ lost[1:] * lower
    return np.where(totals[:, 0] > 0, shares / np.maximum(totals[:, 0], 1), lower)


def _probabilities(model: Model, ends: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The probability of the last word of each trigram after its first two."""
    pairs, place = np.unique(np.concatenate([firsts << HALF | ends >> HALF, ends]), return_inverse=True)
    pair_counts, totals = np.zeros(len(pairs), np.int64), np.zeros((len(pairs), 4), np.int64)
    counts = np.zeros(len(ends), np.int64)
    first_pair = place[: len(ends)]
    trigrams = _by_part(pairs[first_pair], model.parts)
    at = np.zeros(len(pairs), np.int64)
    for part, own in enumerate(_by_part(pairs, model.parts)):
        keys, known = _dense(pairs[own], model.size), np.zeros(len(own), bool)
        shared, others, other_counts = model.before.get(part, (None, None, None))
        if part in model.follows:
            known_pairs, sums, known_trigrams, seen = model.follows[part]
            places, known = find_keys(known_pairs, keys)
            at[own] = np.where(known, places, -1)
            places = places[known]
            totals[own[known]] = counts_at(sums, (places[:, None] * 4 + np.arange(4)).ravel()).reshape(-1, 4)
            pair_counts[own[known]] = counts_at(shared, places)
            wanted = trigrams[part][at[first_pair[trigrams[part]]] >= 0]
            places, found = find_keys(known_trigrams, _dense(at[first_pair[wanted]].astype(np.uint64) << HALF | ends[wanted] & LOW, model.size))
            counts[wanted[found]] = counts_at(seen, places[found])
        if others:
            places, found = find_keys(others, keys[~known])
            pair_counts[own[~known][found]] = counts_at(other_counts, places[found])
    pair_counts, totals = pair_counts[place[len(ends) :]], totals[first_pair]
    follows = _by_word(model, ends & LOW)[:, 0]
    words, pairs, trigrams = model.discounts
    single = (follows - np.array(words)[np.minimum(follows, 3)]) / max(model.kinds, 1) + model.word_rest / (model.size + 1)
    return _interpolated(counts, totals, trigrams, _interpolated(pair_counts, _by_word(model, ends >> HALF)[:, 1:], pairs, single))


def score_texts(docs: DataFrame, model: Model) -> DataFrame:
    """Log10 probabilities of the whole ``text`` of every row of ``docs`` (``doc_id, text``).

    Returns ``doc_id, n_tokens, n_known, base_score, score``.  The end of a text is a token;
    null and empty texts have only that.  ``base_score`` comes from single words with one
    added to every count, ``score`` from the model.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = sent.value
        for batch in batches:
            columns: list[list[np.ndarray]] = [[], [], [], []]
            for hashes, bounds in tokens_of(batch.column(1)):
                numbers, counts = word_numbers(model.words, hashes, model.size)
                ends, keys = _keyed(*_grams_of(numbers, bounds, model.size))
                keys, back = np.unique(keys, return_inverse=True)
                chances = _probabilities(model, ends[(keys >> HALF).astype(np.int64)], keys & LOW)
                base = np.log10((counts + 1) / (model.tokens + model.size + 1))
                values = (np.ones(len(hashes), np.int64), (counts > 0).astype(np.int64), base, np.log10(chances)[back])
                for column, value in zip(columns, values):
                    column.append(np.add.reduceat(value, bounds[:-1]))
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
            results = [pa.array(np.concatenate(c) if c else [], t) for c, t in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *results], ["doc_id", "n_tokens", "n_known", "base_score", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, base_score double, score double"
    )
