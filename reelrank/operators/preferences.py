"""Members' preferences over time, and what they were when something happened."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.functions import ratings as rules


def preference_history(members: DataFrame, patches: DataFrame) -> DataFrame:
    """(user_id, genres, favorite_genres, valid_from, valid_to): each state of a member's lists.

    The stored lists come first (valid_from null); a patch replaces the lists it supplies, in
    order of (patched_at, seq). valid_to is null for the present state. Patches of unknown
    users are left out.
    """
    stored = members.select("user_id", F.lit(None).cast("timestamp").alias("valid_from"), F.lit(None).cast("long").alias("seq"),
                            "preferences.genres", "preferences.favorite_genres")
    later = patches.join(members, "user_id", "left_semi").select(
        "user_id", F.col("patched_at").alias("valid_from"), "seq", "genres", "favorite_genres")
    order = Window.partitionBy("user_id").orderBy("valid_from", "seq")
    latest = lambda column: F.last(column, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias(column)
    states = stored.unionByName(later).select("user_id", "valid_from", latest("genres"), latest("favorite_genres"),
                                              F.lead("valid_from").over(order).alias("valid_to"))
    return states.filter("valid_from IS NULL OR valid_to IS NULL OR valid_from < valid_to")


def ratings_with_preferences(events: DataFrame, history: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every valid rating event of a member beside the member's lists at that moment, once for each seq.

    `in_taste` says whether the movie has one of the favourite genres (or, where those were
    never set, of the stated ones); it is null without such genres or for an unknown movie.
    Events and states meet by user and month, so that a busy member is spread over months.
    """
    valid = events.filter(rules.is_valid_event(F.col("user_id"), F.col("movie_id"), F.col("rating")))
    valid = valid.select("seq", "user_id", "movie_id", "rating", "rated_at").dropDuplicates(["seq"])
    month = lambda time: F.date_trunc("month", time)
    first, last = [events.agg(month(end("rated_at"))).scalar() for end in (F.min, F.max)]
    begin = F.greatest(month("valid_from"), first)
    end = F.least(month("valid_to"), last)
    by_month = history.filter(begin <= end).withColumn("month", F.explode(F.sequence(begin, end, F.expr("INTERVAL 1 MONTH"))))
    then = ((F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("rated_at")))
            & (F.col("valid_to").isNull() | (F.col("rated_at") < F.col("valid_to"))))
    dated = valid.withColumn("month", month("rated_at")).alias("e").join(by_month.alias("h"), ["user_id", "month"]).filter(then)
    taste = F.coalesce("favorite_genres", F.col("h.genres"))
    in_taste = F.when((F.size(taste) > 0) & F.col("movie_genres").isNotNull(),
                      F.coalesce(F.arrays_overlap("movie_genres", taste), F.lit(False)))
    return dated.join(catalog.select("movie_id", F.col("genres").alias("movie_genres")), "movie_id", "left").select(
        "seq", "user_id", "movie_id", "rating", "rated_at", "h.genres", "favorite_genres", in_taste.alias("in_taste"))
