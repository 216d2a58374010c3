"""One function per corpus job over the stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmeans.llm import (
    bpe,
    exact_dedup,
    hilbert_shards,
    html_text,
    jaccard_join,
    multi_index,
    ngram_model,
    personal_data,
    source_divergence,
    source_mixing,
    toxicity,
    url_rules,
)
from lexmeans.session import read_table

URL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document and the row that stays."""
    docs = read_table(spark, tables_dir, "documents")
    return exact_dedup.duplicate_groups(docs, exact_dedup.build_index(docs))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with source weights 1, 2, 3 takes."""
    mixed = source_mixing.mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block for every page, with block decisions carried over declared links."""
    pages = read_table(spark, tables_dir, "pages")
    return url_rules.judge_urls(pages, url_rules.declared_links(pages), URL_RULES)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 8 shards of equal row counts along a Hilbert curve of their metadata, equal texts together."""
    text = F.col("text")
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(F.encode(text, "utf-8"), F.encode(F.lit(""), "utf-8"))).alias("text_crc32"),
        F.xxhash64(F.coalesce(text, F.lit(""))).alias("text_hash"),
    )
    sharded = hilbert_shards.shard_rows(rows, ["source", "lang", "size"], 8, ties=["doc_id"], group="text_hash")
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve"
    )


def article_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    texts = html_text.extract_text(read_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def encoded_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    coded = bpe.encode_documents(read_table(spark, tables_dir, "documents"), tokenizer_file, decode=True)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 80% or more of their 5-word sequences."""
    return jaccard_join.similar_documents(read_table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the doc_ids is kept out of the learning."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = toxicity.score_texts(docs.select("doc_id", "text"), toxicity.train(docs, labels, ~held_out))
    return scored.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document; a seventh of the doc_ids is kept out of the counts."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    model = ngram_model.train(docs.where(~held_out))
    return ngram_model.score_texts(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return multi_index.nearest_neighbours(read_table(spark, tables_dir, "embeddings"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of e-mail and IP addresses, card and phone numbers in every document.

    The counts and ``base_sha256`` cover the plain forms; ``spans`` lists all that was found.
    """
    found = personal_data.find_personal_data(read_table(spark, tables_dir, "documents"))
    plain = F.filter("spans", lambda s: s["plain"])

    def listed(spans):
        places = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
        return F.array_join(places, ",")

    def count(kind):
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"), listed("spans").alias("spans"))


def source_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words set them apart."""
    return source_divergence.compare_sources(read_table(spark, tables_dir, "documents"))
