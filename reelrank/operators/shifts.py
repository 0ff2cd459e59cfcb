"""The moment at which each movie's ratings shifted most.

Every moment splits a movie's ratings into those before and those from then on. Both sides
follow from running totals, which are summed slice by slice and then put together, so the
ratings of one very popular movie are spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.session import materialize

#: Splits this close to the strongest count as equally strong.
TOLERANCE = 1e-9
#: A slice has at most two to this power moments. Window functions hold a whole slice, and up to
#: 4,096 rows they do so without a buffer that may have to go to disk.
_SLICE_BITS = 12


def _slices(ratings: DataFrame) -> DataFrame:
    """(movie_id, rated_ts, n, total, slice): ratings of each moment; slices follow each other in time."""
    moments = ratings.groupBy("movie_id", "rated_ts").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    n_parts = int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(moments.repartitionByRange(n_parts, "movie_id", "rated_ts").sortWithinPartitions("movie_id", "rated_ts")
                       .withColumn("slice", F.shiftright(F.monotonically_increasing_id(), _SLICE_BITS)), "rating_moments")


def rating_shifts(ratings: DataFrame) -> DataFrame:
    """(movie_id, shifted_at, n_before, n_after, mean_before, mean_after, strength) from `ratings` (movie_id, rating, rated_ts).

    Strength is the difference of the means, in standard deviations of all the movie's ratings,
    times sqrt(n_before * n_after / n). Of equally strong splits the earliest counts. Movies whose
    ratings are all alike, or all of one moment, have no split; ratings without a time are left out.
    """
    ratings = ratings.where("rated_ts IS NOT NULL")
    moments = _slices(ratings)
    movies = (ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_all"), F.sum("rating").alias("total_all"),
                                              F.stddev_pop("rating").alias("spread"), F.min("rating").alias("least"),
                                              F.max("rating").alias("most")).where("least < most"))
    earlier = Window.partitionBy("movie_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (moments.groupBy("movie_id", "slice").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
              .select("movie_id", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("n_start"),
                      F.coalesce(F.sum("total").over(earlier), F.lit(0.0)).alias("total_start")).join(movies, "movie_id"))
    in_slice = Window.partitionBy("movie_id", "slice")
    before = in_slice.orderBy("rated_ts").rowsBetween(Window.unboundedPreceding, -1)
    # Summed before the join, so the moments are sorted once for both.
    running = moments.select("movie_id", "slice", "rated_ts",
                             F.coalesce(F.sum("n").over(before), F.lit(0)).alias("n_within"),
                             F.coalesce(F.sum("total").over(before), F.lit(0.0)).alias("total_within"))
    splits = (running.join(starts, ["movie_id", "slice"])
              .select("movie_id", "slice", F.col("rated_ts").alias("shifted_at"), "n_all", "total_all", "spread",
                      (F.col("n_start") + F.col("n_within")).alias("n_before"),
                      (F.col("total_start") + F.col("total_within")).alias("total_before")).where("n_before > 0")
              .withColumn("n_after", F.col("n_all") - F.col("n_before"))
              .withColumn("mean_before", F.col("total_before") / F.col("n_before"))
              .withColumn("mean_after", (F.col("total_all") - F.col("total_before")) / F.col("n_after"))
              .withColumn("strength", F.abs(F.col("mean_after") - F.col("mean_before")) / F.col("spread")
                          * F.sqrt(F.col("n_before") / F.col("n_all") * F.col("n_after"))))
    for group in (in_slice, Window.partitionBy("movie_id")):  # few splits are left when a movie's slices meet
        splits = (splits.withColumn("greatest", F.max("strength").over(group))
                  .where(F.col("strength") >= F.col("greatest") - TOLERANCE))
    columns = ["n_before", "n_after", "mean_before", "mean_after", "strength"]
    first = splits.groupBy("movie_id").agg(F.min(F.struct("shifted_at", *columns)).alias("first"))
    return first.select("movie_id", "first.*")
