"""A positional index of words, and a phrase search that reads only the words it needs.

Words are numbered through each file, across line breaks.  The index holds the places of a word in
a file in blocks of consecutive word numbers, so a very frequent word takes several rows.  It is
sorted by word: a search for some words reads only the parts of the files that hold them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexmeans.functions.text import pieces, strip_piece
from lexmeans.operators.totals import running_totals
from lexmeans.operators.words import tokenize
from lexmeans.session import stored
from lexmeans.sources.corpus import with_chunk

# Word numbers covered by one row of the index.
_BLOCK = 10_000


def placed_words(lines: DataFrame) -> DataFrame:
    """Every word of ``lines`` with its place: ``file_name, line_no, file_start, word_no, word``.

    ``lines`` has ``line_id, file_name, line_no, text``, each line once.  Lines follow each other
    by ``line_no``, then ``line_id``; null text has no words.  ``word_no`` counts from 1 in each
    file, ``file_start`` is the number of words in all files before it.  Lines are numbered in
    chunks, so a very large file is spread over many tasks.
    """
    return _placed_in_chunks(lines).drop("chunk")


def placed_lines(lines: DataFrame, size: Column) -> DataFrame:
    """``lines`` that have a file with words, with ``chunk``, ``file_start`` and ``offset``, the number of words before them in the file.

    See :func:`placed_words`; ``size`` is the number of words in a line.
    """
    if "chunk" not in lines.columns:
        lines = with_chunk(lines)
    sizes = lines.groupBy("file_name", "chunk").agg(F.sum(size).alias("size"))
    placed = running_totals(sizes.where("size > 0"), [F.col("file_name"), F.col("chunk")], {"before": "size"})
    starts = placed.groupBy("file_name").agg(F.min("before").alias("file_start"))
    offsets = placed.join(starts, "file_name").select("file_name", "chunk", "file_start", (F.col("before") - F.col("file_start")).alias("offset"))
    earlier = Window.partitionBy("file_name", "chunk").orderBy("line_no", "line_id").rowsBetween(Window.unboundedPreceding, -1)
    inside = lines.withColumn("inside", F.coalesce(F.sum(size).over(earlier), F.lit(0)))
    return inside.join(offsets, ["file_name", "chunk"]).withColumn("offset", F.col("offset") + F.col("inside")).drop("inside")


def _placed_in_chunks(lines: DataFrame) -> DataFrame:
    """:func:`placed_words` with ``chunk``; ``lines`` that are dealt by file and ``chunk`` stay where they are."""
    placed = placed_lines(lines, F.size(F.coalesce(pieces("text"), F.array())).cast("long"))
    words = placed.select("file_name", "chunk", "line_no", "file_start", "offset", F.posexplode(pieces("text")).alias("place", "piece"))
    word_no = F.col("offset") + F.col("place") + 1
    return words.select("file_name", "chunk", "line_no", "file_start", word_no.alias("word_no"), strip_piece("piece").alias("word"))


def write_phrase_index(lines: DataFrame, path: str, parts: int | None = None) -> None:
    """Writes the index of ``lines`` (see :func:`placed_words`) to the new folder ``path``, in ``parts`` files if given."""
    place = F.struct("word_no", "line_no")
    keys = ["word", "file_name", "block"]
    words = _placed_in_chunks(lines).withColumn("block", F.floor((F.col("word_no") - 1) / _BLOCK))
    # A word's places in a chunk travel together.
    per_chunk = words.groupBy(*keys, "chunk").agg(F.collect_list(place).alias("places"))
    # Stored, since range bounds are sampled from the rows before they are dealt.
    dealt = stored(per_chunk, "chunk-places").repartitionByRange(*([parts] if parts else []), *keys)
    index = dealt.groupBy(*keys).agg(F.array_sort(F.flatten(F.collect_list("places"))).alias("places"))
    index.sortWithinPartitions(*keys).write.parquet(path)


def find_phrases(index: DataFrame, phrases: Sequence[str]) -> DataFrame:
    """Every place of the ``phrases``: ``phrase, file_name, word_no, line_no`` of the first word.

    Phrases are split into words like the text, so case and punctuation don't matter; one without
    words is found nowhere.  The filter on words reaches the scan of the index.
    """
    spark = index.sparkSession
    given = spark.createDataFrame([(p,) for p in dict.fromkeys(phrases)], "phrase string")
    wanted = [(r.phrase, r.token_no, r.word) for r in tokenize(given, "phrase", ["phrase"], positions=True).collect()]
    steps = spark.createDataFrame(wanted, "phrase string, step int, word string")
    lengths = steps.groupBy("phrase").agg(F.max("step").alias("length"))
    places = (
        index.where(F.col("word").isin(sorted({w for _, _, w in wanted})))
        .join(F.broadcast(steps.join(lengths, "phrase")), "word")
        .select("phrase", "length", "step", "file_name", F.inline("places"))
    )
    # The words of a find all point to the same first word.
    return (
        places.groupBy("phrase", "length", "file_name", (F.col("word_no") - F.col("step") + 1).alias("word_no"))
        .agg(F.count(F.lit(1)).alias("met"), F.min(F.when(F.col("step") == 1, F.col("line_no"))).alias("line_no"))
        .where("met = length")
        .select("phrase", "file_name", "word_no", "line_no")
    )
