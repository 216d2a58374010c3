"""The longest passage that each file shares with another file.

Runs of words get names such that equal runs have equal names.  The search starts with all runs of
eight words, compared by hash, and keeps those that stand in two or more files: few of them, in
most corpora.  Runs of 16, 32 and more words are named by the names of their halves.  From the
longest such run of each file, the search then adds half the length, a quarter and so on, as long
as another file still agrees.  Files that share no eight words are searched again for runs of four,
then two, then one, and only their own runs are looked for in the others.

Runs are compared by names, never file by file, so a passage that stands in very many files costs
one row for each place.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexmeans.functions.text import pieces, strip_piece
from lexmeans.operators.phrases import placed_lines
from lexmeans.session import stored

# Words in the runs that the search starts with, and in fewer steps those of files without such a run.
_WIDTHS = (8, 4, 2, 1)
# Words that a task hashes together; the next few go along, for runs that cross the border.
_BLOCK = 1 << 16
# Words whose runs a task compares, and hashes that every task may hold (8 bytes each).
_WORDS_A_PART = 1 << 20
_FEW_HASHES = 1 << 20
_SEEDS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93))
_MIX = np.uint64(0xFF51AFD7ED558CCD)
_SHIFT = np.uint64(32)


def _mixed(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ (values >> _SHIFT)) * _MIX
    return values ^ (values >> _SHIFT)


def _hashed_blocks(lines: DataFrame) -> DataFrame:
    """The hashes of neighbouring words in one row: ``file, place`` of the first, ``own`` words and ``hashes``, which run on.

    ``lines`` has ``file, place, hashes``.  A line that crosses a border is cut there.
    """

    def gather(table: pa.Table) -> pa.Table:
        table = table.sort_by("place")
        place, hashes = table.column("place")[0].as_py(), table.column("hashes").combine_chunks().flatten()
        own = min(len(hashes), (table.column("block")[0].as_py() + 1) * _BLOCK - place)
        return pa.table({"file": table.column("file")[:1], "place": [place], "own": [own], "hashes": pa.array([hashes.to_numpy()], pa.list_(pa.int64()))})

    ahead, place, end = _WIDTHS[0] - 1, F.col("place"), F.col("place") + F.size("hashes")
    first = F.floor(F.greatest(place - ahead, F.col("file") + 1) / _BLOCK)
    cut = lines.withColumn("block", F.explode(F.sequence(first, F.floor((end - 1) / _BLOCK))))
    start = F.greatest(place, F.col("block") * _BLOCK)
    size = F.least(end, (F.col("block") + 1) * _BLOCK + ahead) - start
    own = F.slice("hashes", (start - place + 1).cast("int"), size.cast("int"))
    return cut.select("file", "block", start.alias("place"), own.alias("hashes")).groupBy("file", "block").applyInArrow(
        gather, "file long, place long, own long, hashes array<long>"
    )


def _run_hashes(blocks: pa.RecordBatch, width: int, seeds: Sequence[np.uint64]) -> Iterator[tuple[int, list[np.ndarray]]]:
    """For each row of ``blocks``, its number and the hashes of its runs of ``width`` words, one array for each seed."""
    for row in range(blocks.num_rows):
        own = blocks.column("own")[row].as_py()
        words = blocks.column("hashes")[row].values.to_numpy().view(np.uint64)
        columns = []
        for seed in seeds:
            runs, size = _mixed(words + seed), 1
            while size < width:
                runs = _mixed(runs[:-size] * seed + runs[size:])
                size *= 2
            columns.append(runs[:own].view(np.int64))
        yield row, columns


def _runs(blocks: DataFrame, width: int) -> DataFrame:
    """All runs of ``width`` words: ``file, place`` and 128 bits of hash as ``hash, more``."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, columns in _run_hashes(batch, width, _SEEDS):
                file, place = (batch.column(c)[row].as_py() for c in ("file", "place"))
                count = len(columns[0])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(count, file)), pa.array(np.arange(place, place + count)), *map(pa.array, columns)], ["file", "place", "hash", "more"]
                )

    return blocks.mapInArrow(hashed, "file long, place long, hash long, more long")


def _different_runs(blocks: DataFrame, width: int) -> DataFrame:
    """``hash, file`` of all runs of ``width`` words, each once for a block, however often it is repeated there."""

    def different(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, (hashes,) in _run_hashes(batch, width, _SEEDS[:1]):
                hashes = np.unique(hashes)
                yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(np.full(len(hashes), batch.column("file")[row].as_py()))], ["hash", "file"])

    return blocks.mapInArrow(different, "hash long, file long")


def _with_hashes(runs: DataFrame, hashes: DataFrame, parts: int) -> DataFrame:
    """The ``runs`` with one of the ``hashes``, each of which comes once.

    Only hashes are held in memory, all of them if they are few, else those of one part; the runs pass by unsorted.
    """
    if hashes.count() <= _FEW_HASHES:
        return runs.join(F.broadcast(hashes), "hash", "left_semi")
    return runs.repartition(parts, "hash").join(hashes.repartition(parts, "hash").hint("shuffle_hash"), "hash", "left_semi")


def _shared_hashes(blocks: DataFrame, files: DataFrame, width: int, parts: int) -> DataFrame:
    """Each ``hash`` of a run of ``width`` words that stands in several files, below the largest width also in one of ``files``.

    Nearly all runs differ, so they are dealt first: combining them before the shuffle would only fill memory.
    """
    runs = _different_runs(blocks, width)
    if width == _WIDTHS[0]:
        runs = runs.repartition(parts, "hash")
    else:
        own = _different_runs(blocks.join(files, "file", "left_semi").select(blocks.columns), width)
        runs = _with_hashes(runs, stored(own.select("hash").repartition(parts, "hash").distinct(), "sought-runs"), parts)
    return runs.groupBy("hash").agg(F.min("file").alias("low"), F.max("file").alias("high")).where("low < high").select("hash")


def _shared(runs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The ``runs`` (``length, file, place`` and ``keys``) that stand in several files, with a ``name`` for equal keys."""
    names = runs.groupBy("length", *keys).agg(F.min("place").alias("name"), F.min("file").alias("low"), F.max("file").alias("high"))
    return runs.join(names.where("low < high"), ["length", *keys]).select("length", "file", "place", "name")


def _extended(runs: DataFrame, following: DataFrame, by: int, width: int) -> DataFrame:
    """``runs`` made ``by`` words longer, where several files agree.

    ``following`` has runs of ``width`` words, at least ``by``: the one that ends where the longer run ends decides.
    """
    following = following.select("file", F.col("place").alias("end"), F.col("name").alias("next"))
    longer = runs.withColumn("end", F.col("place") + F.col("length") + (by - width)).join(following, ["file", "end"])
    return _shared(longer.withColumn("length", F.col("length") + by).withColumnRenamed("name", "start"), ["start", "next"])


def _sought(runs: DataFrame, files: DataFrame) -> DataFrame:
    """The ``runs`` that equal one of the longest runs of some of the ``files``; ``longest`` marks those of the file itself."""
    best = runs.join(files, "file").groupBy("file").agg(F.max("length").alias("best"))
    marked = runs.join(best, "file", "left").withColumn("longest", F.coalesce(F.col("length") == F.col("best"), F.lit(False))).drop("best")
    wanted = marked.where("longest").select("length", "name").distinct()
    return marked.join(wanted, ["length", "name"])


def _longest(blocks: DataFrame, files: DataFrame, width: int, parts: int) -> DataFrame:
    """The first of the longest passages of each of the ``files`` that shares ``width`` words: ``file, place, length, files``.

    Below the largest width, no file may share twice as many words.
    """
    hashes = stored(_shared_hashes(blocks, files, width, parts), "shared-hashes")
    kept = _with_hashes(_runs(blocks, width), hashes, parts)
    kept = stored(kept.withColumn("length", F.lit(width).cast("long")), "kept-runs")
    levels = [stored(_shared(kept, ["hash", "more"]), "shared-runs")]
    while width == _WIDTHS[0] and not levels[-1].isEmpty():
        size = width << (len(levels) - 1)
        levels.append(stored(_extended(levels[-1], levels[-1], size, size), "shared-runs"))
    found = stored(_sought(reduce(DataFrame.union, levels), files), "longest-runs")
    steps = [(width << i, level) for i, level in enumerate(levels[:-2])][::-1]
    steps += [(by, levels[0]) for by in _WIDTHS if by < width]
    for by, level in steps:
        runs = found.drop("longest")
        longer = _extended(runs.where(F.col("length") > by), level, by, max(by, width))
        found = stored(_sought(runs.unionByName(longer), files), "longest-runs")
    counts = found.select("length", "name", "file").distinct().groupBy("length", "name").agg(F.count(F.lit(1)).alias("files"))
    first = found.where("longest").groupBy("file").agg(F.min(F.struct("place", "length", "name")).alias("first")).select("file", "first.*")
    return first.join(counts, ["length", "name"]).select("file", "place", "length", "files")


def longest_shared_passages(lines: DataFrame) -> DataFrame:
    """One row per file that shares a word with another: ``file_name, words, line_no, passage, files``.

    ``lines`` has ``line_id, file_name, line_no, text``, each line once; passages run on over line
    ends.  Of several equally long passages of a file the first counts.  ``words`` is the length,
    ``line_no`` the line of the first word, and ``files`` the number of files with the passage.
    Null texts have no words, and lines without a file name belong to no file.
    """
    hashes = F.transform(F.coalesce(pieces("text"), F.array()), lambda piece: F.xxhash64(strip_piece(piece)))
    hashed = stored(lines.select("line_id", "file_name", "line_no", "text", hashes.alias("hashes")), "hashed-lines")
    placed = placed_lines(hashed, F.size("hashes").cast("long")).where(F.size("hashes") > 0)
    place = F.col("file_start") + F.col("offset") + 1
    placed = stored(placed.select("file_name", "line_no", F.col("file_start").alias("file"), place.alias("place"), "text", "hashes"), "placed-lines")
    blocks = stored(_hashed_blocks(placed), "hashed-words")
    files = stored(blocks.select("file").distinct(), "files")
    words = blocks.agg(F.sum("own")).first()[0] or 0
    parts = max(lines.sparkSession.sparkContext.defaultParallelism, words // _WORDS_A_PART + 1)
    found = []
    for width in _WIDTHS:
        found.append(stored(_longest(blocks, files, width, parts), "passages"))
        files = stored(files.join(found[-1], "file", "left_anti"), "files")
        if files.isEmpty():
            break
    passages = stored(reduce(DataFrame.union, found).withColumnRenamed("place", "start"), "passages")
    inside = placed.join(passages, "file").where(F.expr("place < start + length and place + size(hashes) > start"))
    words = inside.select("file_name", "line_no", "start", "length", "files", "place", F.posexplode(pieces("text")).alias("at", "piece"))
    texts = words.withColumn("place", F.col("place") + F.col("at")).where("place between start and start + length - 1").withColumn("word", strip_piece("piece"))
    return (
        texts.groupBy("file_name", F.col("length").alias("words"), "files")
        .agg(F.min(F.struct("place", "line_no"))["line_no"].alias("line_no"), F.array_sort(F.collect_list(F.struct("place", "word")))["word"].alias("run"))
        .select("file_name", "words", "line_no", F.array_join("run", " ").alias("passage"), "files")
    )
