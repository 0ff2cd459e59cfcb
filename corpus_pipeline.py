"""Prepares the documents table for training: filter, de-duplicate and pack.

Each stage is a function of (spark, docs, base) and works on everything its predecessor
kept; `run` writes every stage's result as Parquet and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reelrank.llm import packing, quality, simhash, suffix_dedup, toxicity
from reelrank.llm.byte_bpe import Vocabulary
from reelrank.session import materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the toxicity model doesn't reject."""
    weights = toxicity.train_on_labels(spark.read.parquet(f"{base}/documents.parquet"),
                                       spark.read.parquet(f"{base}/labels.parquet"))
    return toxicity.drop_toxic(docs, weights)


def drop_poor(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep_good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without the passages that occur more than once."""
    return suffix_dedup.cut_repeats(docs)


def pack(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Token pieces of the documents, laid into training sequences."""
    vocabulary = Vocabulary(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.pack_documents(docs, vocabulary)


STAGES = [("toxicity", drop_toxic), ("quality", drop_poor), ("near copies", drop_near_copies),
          ("repeats", cut_repeats), ("packing", pack)]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the documents below `base`; the result is the packed pieces."""
    docs = spark.read.parquet(f"{base}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base), name.replace(" ", "_"))
    return docs
