"""Mixing sources to target weights by systematic sampling.

Every source gets a share of all words by its weight.  A document's expected number of
copies is its source's target over its source's size.  The documents of a source are laid
end to end, each as long as its expected copies; one random offset is added, and a document
is taken once for each whole number that its stretch crosses.  Of a few random offsets, each
source uses the one with which its words come nearest to the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmeans.operators.totals import running_totals
from lexmeans.session import stored

WORD = r"[^\x20\x09-\x0D]+"
# Expected copies are whole multiples of 1 / 2**24: integer sums are exact in any order.
UNIT_BITS = 24
UNIT = 1 << UNIT_BITS
# Random offsets drawn for each source; the one whose documents come nearest to the target is used.
OFFSETS = 32


def word_total(text: Column) -> Column:
    """Number of words (runs without ASCII white space) of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[int] = (1, 2, 3), most_repeats: int = 3) -> DataFrame:
    """Target words of each row of ``sources`` (``source, source_size``): adds ``target``.

    Sources in code point order, null last, take ``weights`` in turn.  Targets share the sum
    of all sizes by weight.  None exceeds ``most_repeats`` times its source's size: what is
    over goes to the other sources by weight, until none is above.  That end is
    ``min(level * weight, most_repeats * size)`` with one level for all sources; it is found
    with two running totals, so the number of sources is not bounded by a task's memory.
    """
    order = [F.col("source").isNull(), F.col("source")]
    ranked = running_totals(sources.withColumn("_one", F.lit(1).cast("long")), order, {"_rank": "_one"})
    turn = F.element_at(F.array(*(F.lit(int(w)) for w in weights)), (F.col("_rank") % len(weights) + 1).cast("int"))
    weighted = ranked.withColumn("_weight", turn.cast("long"))
    full = F.lit(most_repeats) * F.col("source_size")
    levels = stored(
        running_totals(weighted, [full / F.col("_weight")], {"_size_before": "source_size", "_weight_before": "_weight"}),
        "source-levels",
    )
    total = levels.agg(F.sum("source_size"), F.sum("_weight")).first()
    if total[0] is None:
        return levels.select("source", "source_size", F.lit(0.0).alias("target"))
    # With the sources before this one at their limit, the others share the rest by weight.
    rest = (F.lit(total[0]) - most_repeats * F.col("_size_before")) / (F.lit(total[1]) - F.col("_weight_before"))
    level = levels.agg(F.max(rest)).first()[0]
    return levels.select(
        "source", "source_size", F.least(F.lit(float(level)) * F.col("_weight"), full.cast("double")).alias("target")
    )


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = (1, 2, 3), most_repeats: int = 3, seed: int = 17
) -> DataFrame:
    """How often the mix takes each row of ``docs`` (``doc_id, text, source``).

    Returns one row per input row: ``doc_id, source, size, source_size, target, copies,
    taken`` and ``row_hash``, which tells apart rows that share a doc_id.  ``taken`` is
    ``copies * size``.  Documents are laid out source by source in a seeded hash order, which no
    pattern in the input can follow; the sum may run on from source to source, since each
    adds an offset of its own.  Only narrow rows are
    sorted: a source with a third of all rows is spread over many partitions.

    Null text has size 0; a null source is a source of its own; sources without words have
    target 0 and are not taken.  The same rows, seed and weights give the same copies.
    """
    sizes = stored(
        docs.select("doc_id", "source", word_total(F.col("text")).alias("size"), row_hash(docs).alias("row_hash")),
        "document-sizes",
    )
    targets = source_targets(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_repeats
    )
    expected = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * UNIT)).otherwise(0)
    rated = sizes.join(
        targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))
    ).select(*sizes.columns, "source_size", "target", expected.cast("long").alias("_expected"))
    order = [F.col("source").isNull(), F.col("source"), F.xxhash64(F.lit(seed), "row_hash"), F.col("doc_id")]
    laid = stored(running_totals(rated, order, {"_start": "_expected"}), "laid-documents")
    offsets = [F.pmod(F.xxhash64(F.lit(seed), F.lit(i)), F.lit(UNIT)) for i in range(OFFSETS)]

    def copies(offset: Column) -> Column:
        start = F.col("_start") + offset
        return F.shiftright(start + F.col("_expected"), UNIT_BITS) - F.shiftright(start, UNIT_BITS)

    taken = [F.sum(copies(o) * F.col("size")) for o in offsets]
    nearest = F.array_min(
        F.array(*(F.struct(F.abs(t - F.first("target")).alias("off"), o.alias("offset")) for t, o in zip(taken, offsets)))
    )
    drawn = laid.groupBy(F.col("source").alias("_source")).agg(nearest["offset"].alias("_offset"))
    return (
        laid.join(drawn, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", copies(F.col("_offset")).cast("int"))
        .select(*sizes.columns, "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )


def row_hash(docs: DataFrame) -> Column:
    """A hash of the columns that describe a document."""
    return F.xxhash64(*(F.col(c) for c in ("doc_id", "text", "source")))


def take_mix(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as ``mixed`` (see :func:`mix_sources`) takes them.

    Rows alike in doc_id, text and source count as one document, repeated as often as all
    of them are taken.  The texts are shuffled once.  Columns are those of ``docs``, whatever
    their names: each row travels as one value.
    """
    keys = ["id", "hash"]
    copies = (
        mixed.where("copies > 0")
        .groupBy(F.coalesce("doc_id", F.lit(-1)).alias("id"), F.col("row_hash").alias("hash"))
        .agg(F.sum("copies").alias("copies"))
    )
    keyed = docs.select(F.struct("*").alias("row"), F.coalesce("doc_id", F.lit(-1)).alias("id"), row_hash(docs).alias("hash"))
    taken = keyed.dropDuplicates(keys).join(copies, keys)
    return taken.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")
