"""Factor-file operators: parsing, health reports, lookups and taste profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.functions import vectors

# Length of a usable vector: the rank of the model that exported the files.
MODEL_RANK = 10


def _features(text: Column) -> Column:
    """The vector of a line, null if it does not parse; each step is computed once per line."""
    return vectors.once(vectors.clean_vector_text(text), lambda cleaned: F.when(
        vectors.vector_text_is_valid(cleaned), vectors.parse_vector_text(cleaned)))


def parse_factor_lines(raw: DataFrame, side: str) -> DataFrame:
    """Every line with its parse result: side, id, valid, features, n_dims."""
    parsed = raw.select(F.lit(side).alias("side"), "id", _features(F.col("features")).alias("features"))
    return parsed.select("side", "id", F.col("features").isNotNull().alias("valid"), "features",
                         F.when(F.col("features").isNotNull(), F.size("features")).cast("int").alias("n_dims"))


def load_factors(raw: DataFrame, side: str) -> DataFrame:
    """Valid vectors only: side, id, features array<float>, n_dims.

    Lines that do not parse leave by way of `explode`: a filter on the parsed vector would
    be moved below the parsing and parse every line once more.
    """
    found = F.filter(F.array(_features(F.col("features"))), lambda vector: vector.isNotNull())
    return raw.select(F.lit(side).alias("side"), "id", F.explode(found).alias("features")).withColumn(
        "n_dims", F.size("features"))


def factor_parse_report(lines: DataFrame, sides=("user", "movie")) -> DataFrame:
    """Lines per (side, length), plus one n_dims = -1 row per side counting the lines
    that did not parse (0 when every line parsed)."""
    dims = F.when(F.col("valid"), F.col("n_dims")).otherwise(F.lit(-1)).cast("int")
    counted = lines.groupBy("side", dims.alias("n_dims")).agg(F.count(F.lit(1)).alias("n_lines"))
    spark = lines.sparkSession
    zero = spark.createDataFrame([(s, -1, 0) for s in sides], "side string, n_dims int, n_lines bigint")
    return counted.unionByName(zero).groupBy("side", "n_dims").agg(F.sum("n_lines").alias("n_lines"))


def factor_info(ids: DataFrame, factors: DataFrame, id_col: str) -> DataFrame:
    """For each id: whether a valid vector exists and its length (0 if none)."""
    f = factors.select(F.col("id").alias(id_col), F.col("n_dims").alias("_d"))
    return ids.join(f, id_col, "left").select(
        id_col, F.col("_d").isNotNull().alias("found"), F.coalesce("_d", F.lit(0)).cast("int").alias("n_dims"))


def model_stats(user_factors: DataFrame, movie_factors: DataFrame, n_examples: int = 10) -> DataFrame:
    """Counts, the length of the lowest-id user vector and the lowest ids per side.

    Each figure is a one-row aggregate or a bounded top-n (`orderBy.limit`, which
    keeps n ids per partition before merging); the one-row results are combined
    as scalar subqueries, so no join and no driver-side collect is involved.
    """
    def lowest(ids: DataFrame) -> DataFrame:
        top = ids.select("id").orderBy("id").limit(n_examples)
        return top.agg(F.sort_array(F.collect_list("id")).alias("ids"))

    users = user_factors.agg(F.count(F.lit(1)).alias("n"),
                             F.min_by("n_dims", "id").alias("d"))
    movies = movie_factors.agg(F.count(F.lit(1)).alias("n"))
    spark = user_factors.sparkSession
    empty_ids = F.array().cast("array<bigint>")
    return spark.range(1).select(
        users.select("n").scalar().alias("n_users"),
        movies.select("n").scalar().alias("n_movies"),
        F.coalesce(users.select("d").scalar(), F.lit(0)).cast("int").alias("n_dims"),
        F.coalesce(lowest(user_factors).select("ids").scalar(), empty_ids).alias("sample_user_ids"),
        F.coalesce(lowest(movie_factors).select("ids").scalar(), empty_ids).alias("sample_movie_ids"),
    )


def features_text(features) -> F.Column:
    """List text that reads back to the same float32 values: `[a, b, ...]`.

    Each float is widened to double and printed in the double's shortest exact
    form, so reading it as a double gives the widened value back and narrowing
    returns the original float.
    """
    return F.concat(F.lit("["), F.array_join(
        F.transform(features, lambda x: x.cast("double").cast("string")), ", "), F.lit("]"))


def usable(factors: DataFrame, rank: int = MODEL_RANK) -> DataFrame:
    return factors.filter(F.col("n_dims") == rank)


def taste_profiles(liked: DataFrame, movie_factors: DataFrame, key: str,
                   rank: int = MODEL_RANK) -> DataFrame:
    """Mean of the usable vectors of each key's liked movies (the "virtual user").

    `liked` has (key, movie_id) and may repeat pairs; repeats count once. One row
    per key with at least one match: profile array<double>, n_matched. The mean is
    one partial/final hash aggregate with an `avg` per position.
    """
    pairs = liked.select(key, "movie_id").dropDuplicates([key, "movie_id"])
    vecs = usable(movie_factors, rank).select(F.col("id").alias("movie_id"), "features")
    matched = pairs.join(vecs, "movie_id", "inner")
    return matched.groupBy(key).agg(
        vectors.mean_vector(F.col("features"), rank).alias("profile"),
        F.count(F.lit(1)).cast("int").alias("n_matched"))
