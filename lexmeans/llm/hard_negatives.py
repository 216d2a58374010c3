"""Hard negatives: rows of another label that score close to an anchor's own positives.

Candidates lie in blocks, dimension by dimension.  For each anchor a block's dimensions are read
from the anchor's largest component to its smallest.  What the unread ones can still add, at
least and at most, bounds every candidate's score; candidates whose bounds leave the wanted range
are no longer read.  The few that stay are scored in full, so results are exact.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexmeans.session import stored

# Rows that one task compares: candidates in a block and anchors sent to it at once.
_CANDIDATES = 8192
_ANCHORS = 1024
# Dimensions read before the candidates are sifted again.
_STEP = 8


def whole_vectors(vectors: Column, scale: int = 256) -> Column:
    """``floor(scale * x)`` of each component, or null where a component is null or not finite."""
    finite = F.forall(vectors, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vectors, lambda x: F.floor(x.cast("double") * scale).cast("long")))


class _Block:
    """The candidates of one task, stored by dimension."""

    def __init__(self, table: pa.Table):
        self.ids = table["id"].to_numpy()
        self.labels = np.array(table["label"].to_pylist(), object)
        self.columns = np.ascontiguousarray(_matrix(table).T)
        self.least, self.most = self.columns.min(1, initial=2**62), self.columns.max(1, initial=-(2**62))

    def scan(self, anchor: np.ndarray, alive: np.ndarray, sift: Callable) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the candidates that ``sift(lowest, highest)`` never drops."""
        order = np.argsort(-np.abs(anchor), kind="stable")
        ends = np.sort([anchor * self.least, anchor * self.most], axis=0)[:, order]
        scores = np.zeros(len(alive), np.int64)
        for start in range(0, len(order), _STEP):
            dims = order[start : start + _STEP]
            for d in dims:
                scores += anchor[d] * self.columns[d][alive]
            low, high = ends[:, start + _STEP :].sum(1)
            stays = sift(scores + low, scores + high)
            if not stays.all():
                alive, scores = alive[stays], scores[stays]
            if not len(alive):
                break
        return alive, scores


def _matrix(table: pa.Table) -> np.ndarray:
    flat = table["vector"].combine_chunks()
    flat = flat if isinstance(flat, pa.Array) else pa.concat_arrays(flat.chunks)
    return flat.flatten().to_numpy().reshape(len(flat), -1)


def _top(places: np.ndarray, scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Where the ``count`` highest scores stand, ties by the smaller id."""
    if len(scores) > count:
        edge = np.partition(scores, -count)[-count]
        near = np.flatnonzero(scores >= edge)
    else:
        near = np.arange(len(scores))
    return near[np.lexsort((ids[places[near]], -scores[near]))[:count]]


def _find_positives(count: int):
    def run(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        rows = []
        if len(candidates) and len(anchors):
            block = _Block(candidates)

            def sift(low, high):
                return high >= np.partition(low, -count)[-count] if len(low) > count else np.ones(len(low), bool)

            for anchor, label, vector in zip(anchors["id"].to_pylist(), anchors["label"].to_pylist(), _matrix(anchors)):
                others = np.flatnonzero((block.labels == label) & (block.ids != anchor))
                places, scores = block.scan(vector, others, sift)
                rows += [(anchor, int(block.ids[places[i]]), int(scores[i])) for i in _top(places, scores, block.ids, count)]
        return _table(rows, ["anchor_id", "positive_id", "positive_score"])

    return run


def _find_negatives(count: int, least: int, most: int):
    def run(candidates: pa.Table, anchors: pa.Table) -> pa.Table:
        rows = []
        if len(candidates) and len(anchors):
            block = _Block(candidates)
            found = zip(*(anchors[c].to_pylist() for c in ("id", "label", "positives")), _matrix(anchors))
            for anchor, label, positives, vector in found:
                # Scores s with least * p <= 100 * s <= most * p.
                windows = [(p, -(-least * p["score"] // 100), most * p["score"] // 100) for p in positives]
                windows = [w for w in windows if w[1] <= w[2]]

                def sift(low, high, windows=windows):
                    stays = np.zeros(len(low), bool)
                    for _, lo, hi in windows:
                        sure = low[(low >= lo) & (high <= hi)]
                        if len(sure) > count:
                            lo = max(lo, np.partition(sure, -count)[-count])
                        stays |= (high >= lo) & (low <= hi)
                    return stays

                if not windows:
                    continue
                places, scores = block.scan(vector, np.flatnonzero(block.labels != label), sift)
                for positive, lo, hi in windows:
                    inside = np.flatnonzero((scores >= lo) & (scores <= hi))
                    for i in inside[_top(places[inside], scores[inside], block.ids, count)]:
                        rows.append((anchor, positive["id"], positive["score"], int(block.ids[places[i]]), int(scores[i])))
        return _table(rows, ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return run


def _table(rows: list[tuple], names: list[str]) -> pa.Table:
    return pa.table({name: pa.array([r[i] for r in rows], pa.int64()) for i, name in enumerate(names)})


def _compare(candidates: DataFrame, anchors: DataFrame, sizes: tuple[int, int], find: Callable, schema: str) -> DataFrame:
    """Brings each block of candidates together with all anchors, a bounded number at a time."""
    blocks, turns = (max(1, -(-n // most)) for n, most in zip(sizes, (_CANDIDATES, _ANCHORS)))

    def dealt(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        place = F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
        return rows.select("*", place.alias(own), F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    left = dealt(candidates, "block", blocks, "turn", turns).groupBy("block", "turn")
    right = dealt(anchors, "turn", turns, "block", blocks).groupBy("block", "turn")
    return left.cogroup(right).applyInArrow(find, schema)


def mine_hard_negatives(
    rows: DataFrame,
    anchor: Column,
    *,
    positives: int = 5,
    negatives: int = 3,
    least: int = 50,
    most: int = 95,
) -> DataFrame:
    """For every anchor and each of its positives, the best rows of other labels in a score window.

    ``rows`` has ``id``, ``label`` and ``vector``, an array of whole numbers; rows with a null in
    one of them take no part, nor do empty vectors.  Vectors have one length and scores must fit
    64 bits.  ``anchor`` tells which rows are anchors.  A score is the inner product with the
    anchor; higher ones come first, ties by the smaller id.  Positives are the first
    ``positives`` other rows with the anchor's label.  Negatives are the first ``negatives`` rows
    of other labels that score from ``least`` to ``most`` percent of the positive.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``, with
    fewer rows where fewer exist.  Of rows with one id, the least one in label and vector counts.
    """
    known = rows.select(
        F.col("id").cast("long").alias("id"),
        F.col("label").cast("string").alias("label"),
        F.col("vector").cast("array<long>").alias("vector"),
        F.coalesce(anchor, F.lit(False)).alias("anchor"),
    ).where("id is not null and label is not null and size(vector) > 0")
    once = known.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*")
    once = stored(once, "scored-rows")
    sizes = once.select(F.count(F.lit(1)), F.count_if("anchor")).first()
    candidates, anchors = once.select("id", "label", "vector"), once.where("anchor").select("id", "label", "vector")

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    near = _compare(candidates, anchors, sizes, _find_positives(positives), "anchor_id long, positive_id long, positive_score long")
    near = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= positives)
    near = near.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct(F.col("positive_id").alias("id"), F.col("positive_score").alias("score"))).alias("positives")
    )
    asked = stored(anchors.join(near, "id"), "anchors")
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    hard = _compare(candidates, asked, sizes, _find_negatives(negatives, least, most), schema)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return (
        hard.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
