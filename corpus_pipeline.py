"""The corpus pipeline: from stored documents to token ids for training.

Toxic documents go, exact and near copies are reduced to one document each, sources are mixed
to target weights, and the rest is encoded.  Every stage works on all that the one before it
kept, and its result is written before the next one reads it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmeans.llm import bpe, exact_dedup, jaccard_join, source_mixing, toxicity
from lexmeans.session import read_table, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity is below one half, learnt from all stored labels.

    Null and empty texts are kept.  Columns may have any names: each row travels as one value.
    """
    model = toxicity.train(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"), F.lit(True))
    rows = docs.select("text", F.struct("*").alias("row"))
    return toxicity.score_texts(rows, model, "score").where("score < 0.5").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each text: the one with the largest doc_id."""
    return exact_dedup.drop_duplicates(docs, exact_dedup.build_index(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each group of similar texts: the one with the smallest doc_id.

    Documents with a doc_id of null are kept.
    """
    groups = jaccard_join.similar_documents(docs)
    dropped = groups.where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: some not at all, some up to three times.

    Null and empty texts have no words; whether they are taken depends on their source's share.
    """
    return source_mixing.take_mix(docs, stored(source_mixing.mix_sources(docs), "mix"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, ready for training: ``doc_id, source, n_tokens, ids``.

    Null and empty texts have no ids.  Repeated rows are encoded each time; other columns end here.
    """
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = bpe.encode_documents(docs, tokenizer_file, keep=("doc_id", "source"))
    return coded.select("doc_id", "source", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
