"""The corpus pipeline from documents to packed pieces."""

import os

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, small)
        assert left.columns == docs.columns
        path = os.path.join(spark.sparkContext.getCheckpointDir().removeprefix("file:"), f"stage-{name}")
        left.write.mode("overwrite").parquet(path)
        docs = spark.read.parquet(path)
        counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and counts[-1] > counts[0] / 3
    assert docs.where(F.col("n_chars") != F.char_length("text")).count() == 0
    pieces = corpus_pipeline.run(spark, small)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_odd_rows_pass_through_every_stage(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet").limit(30)
    odd = docs.union(docs.limit(5)).union(spark.createDataFrame([(None, None, None, None, None), (901, "", "en", "s", 0), (901, None, "", "", None)], docs.schema))
    for rows in (odd, docs.limit(0)):
        left = rows
        for _, stage in corpus_pipeline.STAGES[:-1]:
            left = stage(spark, left, small)
            assert left.schema.names == docs.schema.names
        assert corpus_pipeline.STAGES[-1][1](spark, left, small).select("doc_id").distinct().count() == left.select("doc_id").distinct().count()
