"""How far the sources of a language differ in their words.

The counts of terms by source form a matrix with mostly empty cells.  It is cut into blocks of
columns, and each block is read as a tree of squares: a square that is empty for two groups of
sources costs one multiplication, whatever its size, and only squares with counts are opened,
down to single cells.

Every group gives each kept term the share ``p = 1 + floor(10^9 * (n + 1) / (N + V))``: n its
count there, N the group's count of kept terms, V the number of kept terms.  Two shares differ by
``floor((p - q)^2 / q)``.  All of it is whole-number arithmetic.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexmeans.session import stored

# ASCII letters in lower case and all bytes of other characters; everything else separates terms.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))
# Entries a task counts before it hands them on.
_HELD = 200_000
# Columns in a block, on average, and sources compared in one task.
_COLUMNS = 1024
_LEVELS = 5
_ROWS = 1 << _LEVELS
_PRICED = "lang string, source string, item string, value long, apart long, width long, terms long"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts and documents of each term, summed over the documents that a task sees."""
    totals: dict = defaultdict(lambda: (Counter(), Counter()))

    def handed_on() -> Iterator[pa.RecordBatch]:
        for (lang, source), (counts, docs) in totals.items():
            # The bytes are those of the input's strings, so they need no new check.
            terms = pa.array(list(counts), pa.binary()).view(pa.string())
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * len(counts), pa.string()),
                    pa.array([source] * len(counts), pa.string()),
                    terms,
                    pa.array(counts.values(), pa.int64()),
                    pa.array([docs[t] for t in counts], pa.int64()),
                ],
                names=["lang", "source", "term", "n", "docs"],
            )
        totals.clear()

    for batch in batches:
        langs, sources = batch.column("lang").to_pylist(), batch.column("source").to_pylist()
        for lang, source, text in zip(langs, sources, batch.column("text")):
            terms = text.as_buffer().to_pybytes().translate(_TERM_BYTES).split()
            counts, docs = totals[lang, source]
            counts.update(terms)
            docs.update(set(terms))
        if sum(len(counts) for counts, _ in totals.values()) > _HELD:
            yield from handed_on()
    yield from handed_on()


def _share(count: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(10^9 * (count + 1) / (total + terms))``, exact for any 64-bit counts."""
    part = (count + 1).cast("decimal(20,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.call_function("div", part, (total + terms).cast("decimal(20,0)")).cast("long") + 1


def _price_block(block: pa.Table) -> pa.Table:
    """Summed differences of all pairs of sources over the terms of one block.

    Rows without a term name the sources, with their share of a term they don't have.  Terms that
    none of these sources has aren't in the block; ``width`` and ``apart`` allow for them later.
    """
    first, second = block["strip"][0].as_py(), block["other_strip"][0].as_py()
    place = block["place"].to_numpy()
    row = place % _ROWS + np.where(place // _ROWS == first, 0, _ROWS)
    height = _ROWS if first == second else 2 * _ROWS
    share, named = block["share"].to_numpy(), np.asarray(block["term"].is_null())
    absent = np.ones(height, np.int64)
    absent[row[named]] = share[named]
    names = dict(zip(row[named].tolist(), block["source"].filter(block["term"].is_null()).to_pylist()))

    column = block["term"].filter(block["term"].is_valid()).combine_chunks().dictionary_encode()
    column = (column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column).indices.to_numpy()
    width = int(column.max(initial=-1)) + 1
    squares = -(-width // _ROWS)
    filled = np.zeros((height, squares * _ROWS), bool)
    filled[row[~named], column] = True
    # Terms found in the same sources lie side by side, which leaves larger squares empty.
    order = np.empty(width, np.int64)
    order[np.lexsort(filled[:, :width])] = np.arange(width)
    column = order[column] if width else column
    filled[:] = False
    filled[row[~named], column] = True
    shares = np.repeat(absent[:, None], filled.shape[1], axis=1)
    shares[row[~named], column] = share[~named]

    levels = [filled]
    for _ in range(_LEVELS):
        f = levels[-1]
        levels.append(f[0::2, 0::2] | f[1::2, 0::2] | f[0::2, 1::2] | f[1::2, 1::2])
    sums = np.zeros((height, height), np.int64)
    empty_columns = np.zeros((height, height), np.int64)
    c = np.arange(squares)
    i, j = np.zeros_like(c), np.zeros_like(c)
    if first != second:
        i, j, c = np.concatenate([i, i + 1]), np.concatenate([j + 1, j]), np.concatenate([c, c])
    for level in range(_LEVELS, -1, -1):
        side = 1 << level
        opened = levels[level][i, c] | levels[level][j, c]
        shut = ~opened
        count = np.zeros((height // side, height // side), np.int64)
        np.add.at(count, (i[shut], j[shut]), np.clip(width - c[shut] * side, 0, side))
        empty_columns += count.repeat(side, 0).repeat(side, 1)
        i, j, c = i[opened], j[opened], c[opened]
        if level:
            i, j, c = (np.concatenate([2 * x + (b >> k & 1) for b in range(8)]) for k, x in enumerate((i, j, c)))
    p, q = shares[i, c], shares[j, c]
    np.add.at(sums, (i, j), (p - q) ** 2 // q)
    apart = (absent[:, None] - absent) ** 2 // absent
    sums += empty_columns * apart

    pairs = [(a, b) for a in names for b in names if a != b and (first == second or (a < _ROWS) != (b < _ROWS))]
    return pa.table(
        {
            "lang": pa.array([block["lang"][0].as_py()] * len(pairs), pa.string()),
            "source": pa.array([names[a] for a, _ in pairs], pa.string()),
            "item": pa.array([names[b] for _, b in pairs], pa.string()),
            "value": pa.array([int(sums[a, b]) for a, b in pairs], pa.int64()),
            "apart": pa.array([int(apart[a, b]) for a, b in pairs], pa.int64()),
            "width": pa.array([width] * len(pairs), pa.int64()),
            "terms": pa.array([block["terms"][0].as_py()] * len(pairs), pa.int64()),
        }
    )


def compare_sources(docs: DataFrame, least_docs: int = 3, most_terms: int = 200) -> DataFrame:
    """Distances between the sources of each language, and the terms that set a source apart.

    Reads ``text``, ``lang`` and ``source`` of ``docs``; null counts as ''.  A language keeps the
    terms found in at least ``least_docs`` of its documents.  Returns ``lang, source, part, item,
    value, rank``.  In part ``pair`` the items are all other sources of the language, with the
    sum of differences over all kept terms (0 if there are none).  In part ``term`` they are the
    source's terms with a higher share than in the language, up to rank ``most_terms``.  Ranks
    start at 1 with the highest value; equal values are ordered by item.  Repeated rows count
    each time; an empty table gives no rows; other columns are not read.
    """
    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")]
    texts = docs.select(*named)
    partial = texts.mapInArrow(_count_terms, "lang string, source string, term string, n long, docs long")
    term = Window.partitionBy("lang", "term")
    counts = (
        partial.repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        .select(
            "lang", "source", "term", "n",
            F.sum("docs").over(term).alias("lang_docs"),
            F.sum("n").over(term).alias("lang_n"),
            (F.min("source").over(term) == F.col("source")).alias("first"),
        )
        .where(F.col("lang_docs") >= least_docs)
    )
    counts = stored(counts, "term-counts")
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("first").alias("firsts"))
    lang = Window.partitionBy("lang")
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").select(
        "lang",
        "source",
        (F.row_number().over(lang.orderBy("source")) - 1).alias("place"),
        F.count(F.lit(1)).over(lang).alias("sources"),
        F.coalesce("total", F.lit(0)).alias("total"),
        F.coalesce(F.sum("total").over(lang), F.lit(0)).alias("lang_total"),
        F.coalesce(F.sum("firsts").over(lang), F.lit(0)).alias("terms"),
    )
    groups = stored(groups, "source-totals")
    cells = counts.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))

    blocks = F.greatest(F.lit(1), F.ceil(F.col("terms") / _COLUMNS)).cast("int")
    columns = ["lang", "source", "place", "sources", "terms", "term", "share", "block"]
    heads = groups.select(
        "*",
        F.lit(None).cast("string").alias("term"),
        F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1).alias("share"),
        F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"),
    )
    placed = cells.withColumn("block", F.pmod(F.xxhash64("term"), blocks).cast("int")).select(columns).union(heads.select(columns))
    own = F.floor(F.col("place") / _ROWS).cast("int")
    strips = F.sequence(F.lit(0), F.floor((F.col("sources") - 1) / _ROWS).cast("int"))
    pairs = (
        placed.withColumn("with", F.explode(strips))
        .select("*", F.least(own, "with").alias("strip"), F.greatest(own, "with").alias("other_strip"))
        .drop("with", "sources")
        .groupBy("lang", "block", "strip", "other_strip")
        .applyInArrow(_price_block, _PRICED)
        .groupBy("lang", "source", "item")
        .agg((F.sum("value") + (F.max("terms") - F.sum("width")) * F.max("apart")).alias("value"))
    )
    everywhere = _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    risen = cells.select("lang", "source", F.col("term").alias("item"), "share", everywhere.alias("q")).where("share > q")
    terms = risen.select("lang", "source", "item", F.expr("(share - q) * (share - q) div q").alias("value"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = [
        part.select("lang", "source", F.lit(name).alias("part"), "item", "value", F.row_number().over(best).alias("rank"))
        for name, part in (("pair", pairs), ("term", terms))
    ]
    return ranked[0].union(ranked[1].where(F.col("rank") <= most_terms))
