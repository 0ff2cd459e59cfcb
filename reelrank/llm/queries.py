"""Jobs over whole tables: each reads its tables below `base` and returns one result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import (bpe, embeddings, exact_dedup, html_text, merkle, packing, quality, sharding, simhash, source_audit,
                          suffix_dedup, token_counts, toxicity)
from reelrank.llm.byte_bpe import Vocabulary
from reelrank.llm.page_examples import labelled_pages


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    scored = quality.score_quality(_table(spark, base, "documents").select("doc_id", "text", "lang"))
    return scored.select("doc_id", "quality.n_words", "quality.word_chars", "quality.n_symbols",
                         "quality.n_dup_lines", "quality.n_repeat_words", "quality.base_failed", "quality.kept")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels outside the held-out third."""
    docs = _table(spark, base, "documents")
    weights = toxicity.train_on_labels(docs, _table(spark, base, "labels"))
    return toxicity.score_toxicity(docs, weights).select(
        "doc_id", toxicity.held_out().alias("held_out"), "score", "predicted")


def document_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(_table(spark, base, "documents"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    vocabulary = Vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.pack_documents(_table(spark, base, "documents"), vocabulary, keep_ids=False).drop("ids")


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Shard and slot of every document along the metadata curve."""
    placed = sharding.shard_documents(_table(spark, base, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "curve")


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Word-piece count of every document."""
    vocabulary = Vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return token_counts.count_tokens(_table(spark, base, "documents"), vocabulary)


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What remains of every document without the 200-byte strings that occur elsewhere."""
    left = suffix_dedup.remove_repeats(_table(spark, base, "documents").select("doc_id", "text"))
    return left.select("doc_id", F.col("_bytes").alias("n_bytes"), F.col("_removed").alias("n_removed"),
                       F.col("_runs").alias("n_spans"), F.sha2("_kept", 256).alias("kept_sha256"))


def encoded_documents(spark: SparkSession, base: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    vocabulary = Vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    decoded = bpe.decode_documents(bpe.encode_documents(_table(spark, base, "documents"), vocabulary), vocabulary)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("data", 256).alias("decoded_sha256"))


def linked_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """Near-duplicate links and component of every embedding."""
    return embeddings.link_vectors(_table(spark, base, "embeddings"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every web page."""
    labelled = spark.createDataFrame([(page,) for page in labelled_pages()], "html string")
    texts = html_text.extract_text(_table(spark, base, "pages"), html_text.train_extractor(labelled))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def source_divergences(spark: SparkSession, base: str) -> DataFrame:
    """How far each source's words lie from other sources and from its language."""
    return source_audit.source_divergences(_table(spark, base, "documents"))


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """Which document stands for each document's text, white space aside."""
    docs = _table(spark, base, "documents")
    docs = docs.withColumn("text_sha256", F.sha2(exact_dedup.without_space(F.col("text")), 256))
    return exact_dedup.exact_duplicates(docs, ("text_sha256",)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def document_manifest(spark: SparkSession, base: str) -> DataFrame:
    """Merkle manifest of the documents, checked against a copy in which some lengths are off by one."""
    docs = _table(spark, base, "documents")
    n_chars = F.col("n_chars").cast("long")
    leaf = lambda length: merkle.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), length, F.col("text"))
    altered = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    rows = docs.select(F.col("lang").alias("tree"), F.col("doc_id").alias("id"), leaf(n_chars).alias("leaf"),
                       F.when(altered, leaf(n_chars + 1)).alias("candidate"))
    return merkle.check_rows(rows).withColumnRenamed("id", "doc_id")
