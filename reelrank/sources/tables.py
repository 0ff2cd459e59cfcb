"""Typed access to the service's Parquet tables.

A table lives at `{base}/{name}.parquet` (a file or a folder of part files). Every
read declares its schema, so no inference pass runs and column pruning and filter
pushdown reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelrank import schemas


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Batch read of one named table with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one named table (a file or a folder of arriving part files).

    The table folder is watched; each new part file joins the next micro-batch.
    """
    schema = schemas.TABLES[name]
    path = table_path(base, name)
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_file(spark, path):
        # A single-file table: watch its folder and pick only that file.
        folder, _, file_name = path.rpartition("/")
        return reader.option("pathGlobFilter", file_name).load(folder)
    return reader.load(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether `path` is a plain file, on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()
