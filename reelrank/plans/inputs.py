"""Shared inputs of the jobs: the imported catalog, current app ratings, factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import catalog as cat_ops
from reelrank.operators import factors as fx
from reelrank.operators import ratings as rt
from reelrank.sources.tables import read_table

# Import time stamped on catalog rows when a job is not given one.
DEFAULT_AS_OF = "2026-01-01T00:00:00Z"


def as_of_column(as_of: str | None):
    return F.lit(as_of or DEFAULT_AS_OF).cast("timestamp")


def catalog(spark: SparkSession, base: str, as_of: str | None = None) -> DataFrame:
    raw = read_table(spark, base, "movie_catalog")
    return cat_ops.import_catalog(raw, as_of_column(as_of))[0]


def catalog_ids(spark: SparkSession, base: str) -> DataFrame:
    return cat_ops.catalog_members(read_table(spark, base, "movie_catalog"))


def current_ratings(spark: SparkSession, base: str, events: DataFrame | None = None) -> DataFrame:
    """Current app ratings, from all events unless some are given."""
    return rt.current_ratings(read_table(spark, base, "rating_events") if events is None else events)


def clean_training(spark: SparkSession, base: str) -> DataFrame:
    return rt.clean_ratings(read_table(spark, base, "movie_ratings"))


def factor_lines(spark: SparkSession, base: str) -> DataFrame:
    users = fx.parse_factor_lines(read_table(spark, base, "user_vectors"), "user")
    movies = fx.parse_factor_lines(read_table(spark, base, "movie_vectors"), "movie")
    return users.unionByName(movies)


def user_factors(spark: SparkSession, base: str) -> DataFrame:
    return fx.load_factors(read_table(spark, base, "user_vectors"), "user")


def movie_factors(spark: SparkSession, base: str) -> DataFrame:
    return fx.load_factors(read_table(spark, base, "movie_vectors"), "movie")


def row_count(spark: SparkSession, base: str, name: str) -> int:
    """Row count of a base table (answered from Parquet footers); used to size blocks."""
    return read_table(spark, base, name).count()
