"""Spread of each movie's ratings over any range of dates, from summaries stored by day.

A day's summary of a movie holds at most about a hundred ratings, each with the number of
ratings it stands for. Summaries merge by adding those numbers up, and so do their errors:
every day is at most 1 % of its own ratings off, hence any range of days as well.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Runs that a day's ratings of a movie are cut into; a rank is off by less than one run.
RUNS = 100
#: Reported quantiles, in percent.
PERCENTS = (10, 50, 90)


def daily_summaries(ratings: DataFrame) -> DataFrame:
    """(day, movie_id, rating, n) from `ratings` (movie_id, rating, rated_ts), by UTC date.

    The largest rating of each run stands for the whole run. Fewer than 2 * RUNS ratings are
    kept as they are, and so is every rating given more often than a run is long. Rows without
    a time belong to no day. Rows that arrive later are summarised on their own and appended.
    """
    counts = (ratings.where("rated_ts IS NOT NULL").groupBy(F.to_date("rated_ts").alias("day"), "movie_id", "rating")
              .agg(F.count(F.lit(1)).alias("n")))
    of_day = Window.partitionBy("day", "movie_id")
    smaller = F.sum("n").over(of_day.orderBy("rating")) - F.col("n")
    length = F.greatest(F.lit(1), F.floor(F.sum("n").over(of_day) / RUNS))
    return (counts.select("day", "movie_id", "rating", "n", F.floor(smaller / length).alias("run"))
            .groupBy("day", "movie_id", "run").agg(F.max("rating").alias("rating"), F.sum("n").alias("n")).drop("run"))


def rating_quantiles(summaries: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """(movie_id, n_ratings, p10, p50, p90) over the days from `first_day` to `last_day`, both included.

    A quantile is a rating that the movie has in that time, at most 1 % of its ratings away
    from the exact rank.
    """
    if first_day > last_day:
        raise ValueError(f"first_day {first_day} is after last_day {last_day}")
    merged = (summaries.where(F.col("day").between(F.lit(first_day), F.lit(last_day)))
              .groupBy("movie_id", "rating").agg(F.sum("n").alias("n")))
    of_movie = Window.partitionBy("movie_id")
    ranked = merged.select("movie_id", "rating", F.sum("n").over(of_movie).alias("n_ratings"),
                           F.sum("n").over(of_movie.orderBy("rating")).alias("up_to"))
    return ranked.groupBy("movie_id", "n_ratings").agg(*[
        F.min(F.when(F.col("up_to") * 100 >= F.col("n_ratings") * p, F.col("rating"))).alias(f"p{p}") for p in PERCENTS])
