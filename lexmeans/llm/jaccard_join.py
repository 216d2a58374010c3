"""Documents whose sets of word n-grams overlap, found by prefix filtering.

Every n-gram has a place in one order of all n-grams, the rare ones first.  Two sets of
similarity ``t`` or more must share an n-gram among the first few of both, so only documents
that meet in such a prefix are compared.  Length, position and suffix filters drop most of
the pairs that meet by chance, and the rest are compared once on their whole texts.

Equal word sequences form one class and are compared as one document.  Classes that meet at
an n-gram are first compared with one of them only.  Where that links them all, as in a large
group of near copies, no other pair is needed to know the group; where it doesn't, a few more
partners are tried, and then all pairs that are not yet connected.  So every link that joins two groups is found, without
listing all pairs within a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexmeans.llm.components import connected_components
from lexmeans.llm.word_hashes import hashed_words, sequence_hashes, shingle_hashes
from lexmeans.session import stored

# How often n-grams occur is counted in this many cells (4 bytes each, sent to the workers).
FREQUENCY_CELLS = 1 << 20
COUNTERS_PER_ROW = 1 << 12
# Cells of the histogram that the suffix filter compares.
SUFFIX_CELLS = 256
# Turns: members of a connected group that each other class is compared with before all the rest.
PARTNERS = (16, 64)


def _sets(texts: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
    """``first_row, class hashes, n-gram sets (sorted)`` for runs of rows."""
    for first, words, bounds in hashed_words(texts):
        grams, ends = shingle_hashes(words, bounds, width)
        yield first, sequence_hashes(words, bounds), [np.unique(grams[a:b]) for a, b in zip(ends, ends[1:])]


def describe_documents(docs: DataFrame, width: int = 5) -> tuple[DataFrame, np.ndarray]:
    """Per row ``doc_id, class_id, n_shingles``, and the frequency cells over all rows.

    ``class_id`` is a hash of the normalised word sequence, null without words.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(FREQUENCY_CELLS, np.uint32)
        names = ["doc_id", "class_id", "n_shingles", "cells", "counts"]
        for batch in batches:
            classes, sizes = [], []
            for _, hashes, sets in _sets(batch.column(1), width):
                classes.append(hashes)
                sizes += map(len, sets)
                every = np.concatenate(sets)
                counts += np.bincount((every % FREQUENCY_CELLS).astype(np.int64), minlength=FREQUENCY_CELLS).astype(np.uint32)
            ids = np.concatenate(classes) if classes else np.zeros(0, np.uint64)
            n = len(sizes)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(ids.view(np.int64), mask=ids == 0),
                    pa.array(sizes, pa.int64()),
                    pa.nulls(n, pa.int32()),
                    pa.nulls(n, pa.binary()),
                ],
                names,
            )
        rows = counts.reshape(-1, COUNTERS_PER_ROW)
        used = np.flatnonzero(rows.any(axis=1))
        empty = pa.nulls(len(used), pa.int64())
        yield pa.RecordBatch.from_arrays(
            [empty, empty, empty, pa.array(used, pa.int32()), pa.array([rows[i].tobytes() for i in used], pa.binary())], names
        )

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for cells, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                sums[cells] = sums.get(cells, 0) + np.frombuffer(counts, np.uint32).astype(np.uint64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(sums, pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], ["cells", "counts"]
        )

    described = stored(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            describe, "doc_id long, class_id long, n_shingles long, cells int, counts binary"
        ),
        "described-documents",
    )
    frequency = np.zeros((FREQUENCY_CELLS // COUNTERS_PER_ROW, COUNTERS_PER_ROW), np.uint64)
    counted = described.where("cells is not null").select("cells", "counts").repartition("cells")
    for row in counted.mapInArrow(add_up, "cells int, counts binary").collect():
        frequency[row["cells"]] = np.frombuffer(row["counts"], np.uint64)
    return described.where("cells is null").select("doc_id", "class_id", "n_shingles"), frequency.ravel()


def prefix_entries(docs: DataFrame, frequency: np.ndarray, percent: int, width: int = 5) -> DataFrame:
    """The prefix n-grams of every class: ``gram, class_id, size, place``.

    A set of ``n`` n-grams shares ``percent`` of ``n`` or more with any similar set, so the
    first ``n`` less that many, plus one, meet one of its n-grams.
    """
    order = docs.sparkSession.sparkContext.broadcast(frequency)

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for _, classes, sets in _sets(batch.column(0), width):
                found: list[tuple[np.ndarray, int]] = []
                for name, grams in zip(classes.tolist(), sets):
                    if len(grams) and name not in seen:
                        seen.add(name)
                        length = len(grams) - -(-percent * len(grams) // 100) + 1
                        rank = order.value[(grams % FREQUENCY_CELLS).astype(np.int64)]
                        found.append((grams[np.argsort(rank, kind="stable")[:length]], name, len(grams)))
                if found:
                    lengths = [len(f[0]) for f in found]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.concatenate([f[0] for f in found]).view(np.int64)),
                            pa.array(np.repeat(np.array([f[1] for f in found], np.uint64).view(np.int64), lengths)),
                            pa.array(np.repeat(np.array([f[2] for f in found], np.int32), lengths)),
                            pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in lengths])),
                        ],
                        ["gram", "class_id", "size", "place"],
                    )

    return docs.select("text").mapInArrow(entries, "gram long, class_id long, size int, place int")


def _meetings(entries: DataFrame) -> DataFrame:
    """Entries whose n-gram is in another class's prefix too, each once; ``hub`` is the least class there."""
    along = Window.partitionBy("gram").orderBy("class_id")
    least = F.first(F.struct("class_id", "size", "place")).over(along)
    return (
        entries.withColumns({"hub": least, "_next": F.lead("class_id").over(along)})
        .where("not (_next <=> class_id) and (hub.class_id != class_id or _next is not null)")
        .drop("_next")
    )


def _could_match(percent: int, a: str, b: str) -> str:
    """Length filter, and position filter for the first n-gram that two prefixes share."""
    size_a, size_b = f"{a}size", f"{b}size"
    rest = f"least({size_a} - {a}place, {size_b} - {b}place)"
    return (
        f"100L * least({size_a}, {size_b}) >= {percent} * greatest({size_a}, {size_b})"
        f" and {100 + percent}L * {rest} >= {percent}L * ({size_a} + {size_b})"
    )


def _class_texts(docs: DataFrame, described: DataFrame, classes: DataFrame) -> DataFrame:
    """``class_id, text`` of one document for each of ``classes``."""

    def own_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            names = [h for _, words, bounds in hashed_words(batch.column(1)) for h in sequence_hashes(words, bounds).view(np.int64).tolist()]
            fits = []
            for wanted, name in zip(batch.column(0).to_pylist(), names):
                # Documents may share a doc_id and still differ.
                fits.append(wanted == name and name not in seen)
                if fits[-1]:
                    seen.add(name)
            yield batch.filter(pa.array(fits, pa.bool_()))

    chosen = described.join(classes, "class_id", "left_semi").groupBy("class_id").agg(F.min("doc_id").alias("_id"))
    found = docs.join(chosen, F.col("doc_id").cast("long").eqNullSafe(F.col("_id"))).select("class_id", "text")
    return found.mapInArrow(own_text, "class_id long, text string")


def verified_links(pairs: DataFrame, texts: DataFrame, percent: int, width: int = 5) -> DataFrame:
    """The ``pairs`` (``a, b``) whose whole texts (``class_id, text``) reach the similarity."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 500):
                batch = whole.slice(start, 500)
                left, right = ([s for _, _, sets in _sets(batch.column(i), width) for s in sets] for i in (2, 3))
                linked = []
                for x, y in zip(left, right):
                    # Suffix filter: what two histograms differ by, the sets differ by at least.
                    allowed = (100 - percent) * (len(x) + len(y)) / (100 + percent)
                    cells = [np.bincount((s % SUFFIX_CELLS).astype(np.int64), minlength=SUFFIX_CELLS) for s in (x, y)]
                    if np.abs(cells[0] - cells[1]).sum() > allowed:
                        linked.append(False)
                        continue
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    linked.append(100 * common >= percent * (len(x) + len(y) - common))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(linked, pa.bool_()))

    # Stored, so its size is known before the join: later turns compare few of the texts, and only those are to be moved.
    compared = stored(pairs.select(F.explode(F.array("a", "b")).alias("class_id")).distinct(), "compared-classes")
    texts = texts.join(compared, "class_id", "left_semi")
    with_left = pairs.join(texts.select(F.col("class_id").alias("a"), F.col("text").alias("text_a")), "a")
    with_both = with_left.join(texts.select(F.col("class_id").alias("b"), F.col("text").alias("text_b")), "b")
    return with_both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _unconnected_pairs(meetings: DataFrame, components: DataFrame, percent: int, partners: int | None) -> DataFrame:
    """Pairs that meet at an n-gram, could match, and lie in different components.

    With ``partners``, each class meets only so many of the largest component at its n-gram.

    At least one of such a pair is outside the component with most classes at the n-gram, so
    only those outside are paired with all: a large connected group costs its size, not its
    square.
    """
    placed = (
        meetings.drop("hub")
        .join(components.withColumnRenamed("node", "class_id"), "class_id", "left")
        .withColumn("component", F.coalesce("component", "class_id"))
    )
    placed = stored(placed, "placed-meetings")
    largest = (
        placed.groupBy("gram", "component")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("gram")
        .agg(F.max_by("component", F.struct("n", "component")).alias("largest"), F.count(F.lit(1)).alias("groups"))
        .where("groups > 1")
    )
    outside = placed.join(largest, "gram").where("component != largest")
    met = placed
    if partners is not None:
        # One order for all n-grams: a class meets the same partners at each of them.
        order = Window.partitionBy("gram").orderBy(F.xxhash64("class_id"), "class_id")
        met = (
            placed.join(largest, "gram")
            .where("component = largest")
            .withColumn("_n", F.row_number().over(order))
            .where(F.col("_n") <= partners)
        )
    other = met.select("gram", *(F.col(c).alias(f"other_{c}") for c in ("class_id", "size", "place", "component")))
    return (
        outside.join(other, "gram")
        .where("component != other_component")
        .where(_could_match(percent, "", "other_"))
        .select(F.least("class_id", "other_class_id").alias("a"), F.greatest("class_id", "other_class_id").alias("b"))
        .distinct()
    )


def similar_documents(docs: DataFrame, percent: int = 80, width: int = 5) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    Documents link when their common n-grams are ``percent`` of all their n-grams or more;
    ``component_id`` is the smallest doc_id reachable over links.  A text with fewer than
    ``width`` words has one n-gram, its whole sequence.  Texts without words, and null, have
    none and stay alone.  Repeated rows are linked with each other.  Other columns are not read.
    """
    docs = docs.select("doc_id", "text")
    described, frequency = describe_documents(docs, width)
    meetings = stored(_meetings(prefix_entries(docs, frequency, percent, width)), "prefix-meetings")
    first_pairs = stored(
        meetings.where("hub.class_id != class_id")
        .where(_could_match(percent, "", "hub."))
        .select(F.col("hub.class_id").alias("a"), F.col("class_id").alias("b"))
        .distinct(),
        "first-pairs",
    )
    # One document stands for each class that is to be compared.
    texts = stored(_class_texts(docs, described, meetings.select("class_id").distinct()), "compared-texts")
    links = stored(verified_links(first_pairs, texts, percent, width), "links")
    components = stored(connected_components(links), "near-groups")
    tried = first_pairs
    # Most classes of a large group link with one of a few partners; the last turn has no limit.
    for partners in (*PARTNERS, None):
        pairs = _unconnected_pairs(meetings, components, percent, partners).join(tried, ["a", "b"], "left_anti")
        pairs = stored(pairs, "more-pairs")
        if not pairs.isEmpty():
            tried = tried.union(pairs)
            links = links.union(stored(verified_links(pairs, texts, percent, width), "links"))
            components = stored(connected_components(links), "near-groups")
    grouped = described.join(components.withColumnRenamed("node", "class_id"), "class_id", "left").withColumn(
        "group", F.coalesce("component", "class_id")
    )
    least = grouped.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("least"))
    return grouped.join(least, "group", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id")
    )
