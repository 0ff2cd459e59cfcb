"""A keyed Parquet table that micro-batches change by writing only the rows they change.

A batch's rows go to `changes/batch=<id>`; for every key it names, they replace all earlier
rows of that key. Every few batches the whole table is written to `full/batch=<id>`, so a
reader needs the newest full copy and the few changes after it. A folder counts once its write
has finished, and a batch builds on what earlier batches wrote, so a retried batch writes the
same rows again and one that died halfway is not seen.

Every folder is partitioned by a hash of the first key, so a batch that looks up a few keys
opens only the files that can hold them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType

PARTS = 64


class KeyedTable:
    def __init__(self, root: str, keys: list[str], schema: StructType, full_every: int = 16):
        self.root = root.rstrip("/")
        self.keys = keys
        self.schema = schema
        self.full_every = full_every
        self._made: set[tuple[str, int]] = set()  # folders written by this object

    def _folder(self, spark: SparkSession, *parts: str):
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join([self.root, *parts]))
        return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path

    def _batches(self, spark: SparkSession, kind: str) -> list[int]:
        """Batches whose `kind` folder is complete. Only a missing folder counts as empty."""
        fs, path = self._folder(spark, kind)
        names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
        return sorted(int(n.removeprefix("batch=")) for n in names
                      if n.startswith("batch=") and fs.exists(self._folder(spark, kind, n, "_SUCCESS")[1]))

    def is_empty(self, spark: SparkSession, before: int | None = None) -> bool:
        """Whether no batch (of those before `before`, if given) has written anything."""
        return not any(before is None or b < before for b in self._batches(spark, "changes"))

    def _part(self):
        return F.pmod(F.xxhash64(self.keys[0]), F.lit(PARTS)).cast("int")

    def read(self, spark: SparkSession, before: int | None = None, near: DataFrame | None = None) -> DataFrame:
        """The table as the batches before `before` (default: all) left it.

        With `near`, only the parts that the first keys of its rows fall in.
        """
        parts = None
        if near is not None and not self.is_empty(spark, before):
            parts = [r[0] for r in near.select(self._part()).distinct().collect()]
        return self._read(spark, before, before, parts)

    def written(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The rows that batch `batch_id` wrote."""
        return self._load(spark, "changes", [batch_id]).filter("NOT _mark").select(*self.schema.fieldNames())

    def _load(self, spark: SparkSession, kind: str, batches: list[int], only: list[int] | None = None) -> DataFrame:
        more = [StructField("_batch", LongType()), StructField("_mark", BooleanType())] if kind == "changes" else []
        schema = StructType([*self.schema.fields, *more, StructField("_part", IntegerType())])
        rows = spark.read.schema(schema).option("basePath", f"{self.root}/{kind}").parquet(
            *[f"{self.root}/{kind}/batch={b}" for b in batches])
        return rows if only is None else rows.filter(F.col("_part").isin(only))

    def _read(self, spark: SparkSession, full_before: int | None, before: int | None, only: list[int] | None = None) -> DataFrame:
        base = max((b for b in self._batches(spark, "full") if full_before is None or b < full_before), default=-1)
        later = [b for b in self._batches(spark, "changes") if b > base and (before is None or b < before)]
        parts = []
        if base >= 0:
            parts.append(self._load(spark, "full", [base], only))
        if later:
            changes = self._load(spark, "changes", later, only)
            newest = changes.groupBy(*self.keys).agg(F.max("_batch").alias("_batch"))
            parts = [p.join(newest, self.keys, "left_anti") for p in parts]
            if len(later) > 1:  # all rows of a single batch are the newest of their keys
                changes = changes.join(newest, [*self.keys, "_batch"], "left_semi")
            parts.append(changes.filter("NOT _mark"))
        names = self.schema.fieldNames()
        if not parts:
            # The filter tells the planner that there are no rows, so it drops joins with them.
            return spark.createDataFrame([], self.schema).filter(F.lit(False))
        return reduce(DataFrame.unionByName, [p.select(*names) for p in parts])

    def commit(self, spark: SparkSession, batch_id: int, rows: DataFrame, changed: DataFrame | None = None) -> None:
        """Replace the rows of the keys in `rows` and `changed`; a key of `changed` without rows
        loses those it had."""
        out = rows.select(*self.schema.fieldNames(), F.lit(False).alias("_mark"))
        if changed is not None:
            out = out.unionByName(changed.select(*self.keys, F.lit(True).alias("_mark")), allowMissingColumns=True)
        self._write(out.withColumn("_batch", F.lit(batch_id).cast("long")), "changes", batch_id)
        base = max((b for b in self._batches(spark, "full") if b < batch_id), default=-1)
        if sum(base < b <= batch_id for b in self._batches(spark, "changes")) >= self.full_every:
            self._write(self._read(spark, batch_id, batch_id + 1), "full", batch_id)
            self._drop_replaced(spark, base)

    def _write(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        rows = rows.withColumn("_part", self._part()).hint("rebalance", "_part")
        rows.write.mode("overwrite").partitionBy("_part").parquet(f"{self.root}/{kind}/batch={batch_id}")
        self._made.add((kind, batch_id))

    def _drop_replaced(self, spark: SparkSession, base: int) -> None:
        """Remove what this object wrote and the full copy of batch `base` replaced. That copy and
        later changes stay, as a retry of the newest batch reads them."""
        for kind, b in sorted(self._made):
            if b < base or (b == base and kind == "changes"):
                fs, path = self._folder(spark, kind, f"batch={b}")
                fs.delete(path, True)
                self._made.discard((kind, b))
