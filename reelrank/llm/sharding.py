"""Shards documents along a Hilbert curve through their metadata.

Language, source and length are quantised to a grid; rows are sorted by their cell's place
on the curve and cut into runs of equal length. Neighbours on the curve are neighbours in
every dimension, so each shard covers a narrow range of all three and readers can skip
files by the minimum and maximum of any of them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.session import materialize

SHARDS = 16
BITS = 5


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Place on the Hilbert curve of each row of `cells` (n x dimensions, values below 2^bits)."""
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    for bit in range(bits - 1, 0, -1):  # undo the rotations, coarsest first
        low = (1 << bit) - 1
        for d in range(dims):
            set_ = (x[d] >> bit & 1).astype(bool)
            swap = np.where(set_, 0, (x[0] ^ x[d]) & low)
            x[0] ^= np.where(set_, low, 0) ^ swap
            x[d] ^= swap
    for d in range(1, dims):
        x[d] ^= x[d - 1]
    flip = np.zeros_like(x[0])
    for bit in range(bits - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flip
    index = np.zeros_like(x[0])
    for bit in range(bits - 1, -1, -1):
        for d in range(dims):
            index = index << 1 | (x[d] >> bit & 1)
    return index


def _cells(docs: DataFrame) -> list[Column]:
    """Grid coordinates: hashed language and source, and the length in half powers of two."""
    top = (1 << BITS) - 1
    length = F.coalesce(F.octet_length("text"), F.lit(0))
    named = [F.pmod(F.xxhash64(F.coalesce(F.col(c), F.lit(""))), F.lit(top + 1)) for c in ("lang", "source")]
    return [*named, F.least(F.floor(2 * F.log2(length + 1)), F.lit(top))]


def shard_documents(docs: DataFrame, shards: int = SHARDS, carry: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, size, text_crc32, curve, shard, slot) for every row of `docs`, plus the columns of `carry`.

    Shards differ by one row at most; `slot` counts from 0 in each. Equal texts of one cell
    lie side by side. Size is the text's UTF-8 bytes plus one, and a null text has none. Rows
    are sorted by range partitions, so a crowded cell is spread over several tasks.
    """
    @F.pandas_udf("long")
    def place(a: pd.Series, b: pd.Series, c: pd.Series) -> pd.Series:
        return pd.Series(hilbert_index(np.stack([a, b, c], axis=1)))

    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
                       place(*_cells(docs)).alias("curve"), *carry)
    order = ["curve", "text_crc32", "size", "doc_id"]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The generated id holds the task's number above bit 33 and the row's place in it below.
    ranked = materialize(rows.repartitionByRange(tasks, *order).sortWithinPartitions(*order)
                         .withColumn("_at", F.monotonically_increasing_id()), "sharded")
    task = F.shiftright("_at", 33)
    counts = sorted((r["task"], r["count"]) for r in ranked.groupBy(task.alias("task")).count().collect())
    before = np.cumsum([0] + [n for _, n in counts]).tolist()
    offsets = spark.createDataFrame([(t, n) for (t, _), n in zip(counts, before)], "_task long, _before long")
    each, more = divmod(before[-1], shards)
    rank = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1)
    long_rows = more * (each + 1)  # rows of the shards that hold one more
    shard = F.when(rank < long_rows, F.floor(rank / (each + 1))).otherwise(
        more + F.floor((rank - long_rows) / max(each, 1)))
    start = F.col("shard") * each + F.least(F.col("shard"), F.lit(more))
    return (ranked.join(F.broadcast(offsets), task == F.col("_task"))
            .withColumn("shard", shard.cast("int")).withColumn("slot", (rank - start).cast("long"))
            .drop("_at", "_task", "_before"))


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write all columns of `docs` to one folder per shard below `path`, in curve order.

    Repeated rows are written as often as they occur; an own column `shard` is replaced.
    """
    own = "_".join(["own", *docs.columns])
    placed = shard_documents(docs.withColumn(own, F.struct("*")), shards, (own,)).repartition(shards, "shard")
    placed = placed.sortWithinPartitions("shard", "slot").withColumnRenamed("shard", f"{own}_shard")
    columns = [F.col(own)[c].alias(c) for c in docs.columns if c != "shard"]
    placed.select(*columns, F.col(f"{own}_shard").alias("shard")).write.partitionBy("shard").parquet(path)
