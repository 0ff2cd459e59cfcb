"""Charts of the movies people like most, day by day.

A like counts half as much every 30 days. What a day adds is a small table of likes by
movie, so charts come from stored daily tables, whatever the number of events behind them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions import numeric
from reelrank.functions import ratings as rules

HALF_LIFE_DAYS = 30
CHART_SIZE = 100


def daily_likes(events: DataFrame, catalog_ids: DataFrame) -> DataFrame:
    """(day, movie_id, n_likes): users who liked a movie of the catalog on a UTC date.

    A day's rows depend on that day's events alone, and replays or repeated likes count once.
    """
    liked = events.filter(rules.is_valid_event(F.col("user_id"), F.col("movie_id"), F.col("rating"))
                          & (F.col("rating") >= rules.LIKE_THRESHOLD))
    return (liked.select(F.to_date("rated_at").alias("day"), "movie_id", "user_id").distinct()
            .groupBy("day", "movie_id").agg(F.count(F.lit(1)).alias("n_likes")).join(catalog_ids, "movie_id", "left_semi"))


def _weigh(daily: DataFrame) -> DataFrame:
    """Weight of a day's likes as seen from the first day of all: later likes weigh more."""
    first = daily.agg(F.min("day").alias("day")).scalar()
    growth = F.pow(F.lit(2.0), F.date_diff("day", first) / HALF_LIFE_DAYS)
    return daily.groupBy("day", "movie_id").agg(F.sum("n_likes").alias("n_likes")).select(
        "day", "movie_id", first.alias("first"), (F.col("n_likes") * growth).alias("weight"))


def _chart(sums: DataFrame, size: int) -> DataFrame:
    """The best `size` movies of each day of `sums` (day, movie_id, first, weight)."""
    decayed = F.col("weight") * F.pow(F.lit(0.5), F.date_diff("day", F.col("first")) / HALF_LIFE_DAYS)
    # 0.5^7 = 0.0078125 must round up, though a product of inexact powers may come out just below it.
    decayed = decayed * (1 + 1e-13)
    order = Window.partitionBy("day").orderBy(F.desc("popularity"), "movie_id")
    return (sums.select("day", "movie_id", numeric.round_half_up(decayed, 6).alias("popularity")).filter("popularity > 0")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)
            .select("day", F.col("rank").cast("int").alias("rank"), "movie_id", "popularity"))


def popularity_charts(daily: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """(day, rank, movie_id, popularity) for each day that has likes, from tables of `daily_likes`.

    Popularity is the sum over all likes up to that day of 0.5^(age in days / 30), to 6 decimals.
    """
    days = daily.select("day").distinct()
    by_movie = Window.partitionBy("movie_id").orderBy("day")
    until = F.coalesce(F.date_sub(F.lead("day").over(by_movie), 1), days.agg(F.max("day")).scalar())
    sums = _weigh(daily).select("movie_id", "first", "day", F.sum("weight").over(by_movie).alias("weight"), until.alias("until"))
    # A movie's sum stands until its next like.
    standing = sums.select("movie_id", "first", "weight", F.explode(F.sequence("day", "until")).alias("day"))
    return _chart(standing.join(days, "day", "left_semi"), size)


def latest_chart(daily: DataFrame, size: int = CHART_SIZE) -> DataFrame:
    """The last day's chart of `popularity_charts`, without the days before."""
    newest = daily.agg(F.max("day").alias("day")).scalar()
    sums = _weigh(daily).groupBy("movie_id").agg(F.max("first").alias("first"), F.sum("weight").alias("weight"))
    return _chart(sums.withColumn("day", newest), size)
