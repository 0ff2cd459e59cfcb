"""What members do within one visit to the app."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelrank.functions import ratings as rules
from reelrank.functions import text
from reelrank.session import materialize


def number_refreshes(log: DataFrame) -> DataFrame:
    """Refreshes and valid ratings with `turn`: how many lists the session had shown by then.

    Entries are range-partitioned by session and time, which splits a busy session over
    several tasks; a small table of per-task counts supplies each slice's start.
    """
    action = F.lower(text.strip_space(F.col("action")))
    rated = (action == "rate") & rules.is_valid_event(F.col("user_id"), F.col("movie_id"), F.col("rating"))
    entries = log.filter(F.col("session_id").isNotNull()).withColumn("refresh", action == "refresh").filter(
        F.col("refresh") | rated)
    n = int(log.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = ["session_id", "logged_at", "entry"]
    sliced = materialize(entries.repartitionByRange(n, *order).withColumn("_slice", F.spark_partition_id()),
                         "session_entries")
    shown = F.sum(F.col("refresh").cast("int"))
    earlier = Window.partitionBy("session_id").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sliced.groupBy("session_id", "_slice").agg(shown.alias("_n")).select(
        "session_id", "_slice", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    within = (Window.partitionBy("session_id", "_slice").orderBy("logged_at", "entry")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (sliced.withColumn("_n", shown.over(within)).join(starts, ["session_id", "_slice"])
            .withColumn("turn", F.col("_start") + F.col("_n")).drop("_slice", "_n", "_start"))


def refresh_changes(log: DataFrame) -> DataFrame:
    """Per refresh after a session's first: movies rated since the previous list, how many of
    them it had shown, the new list's size and how much of it is new.

    A list is its distinct non-null ids; a missing list is empty.
    """
    numbered = number_refreshes(log)
    ids = F.array_distinct(F.filter("movie_ids", lambda m: m.isNotNull()))
    lists = numbered.filter("refresh").select(
        "session_id", "turn", "entry", "user_id", F.coalesce(ids, F.array().cast("array<bigint>")).alias("ids"))
    before = lists.select("session_id", (F.col("turn") + 1).alias("turn"), F.col("ids").alias("old_ids"))
    shown = lists.select("session_id", "turn", F.explode("ids").alias("movie_id"), F.lit(1).alias("_shown"))
    rated = (numbered.filter(~F.col("refresh")).select("session_id", "turn", "movie_id").distinct()
             .join(shown, ["session_id", "turn", "movie_id"], "left").groupBy("session_id", "turn")
             .agg(F.count(F.lit(1)).alias("n_rated"), F.count("_shown").alias("n_rated_shown"))
             .withColumn("turn", F.col("turn") + 1))
    joined = lists.join(before, ["session_id", "turn"]).join(rated, ["session_id", "turn"], "left")
    return joined.select(
        "entry", "session_id", "user_id", F.coalesce("n_rated", F.lit(0)).cast("int").alias("n_rated"),
        F.coalesce("n_rated_shown", F.lit(0)).cast("int").alias("n_rated_shown"), F.size("ids").alias("n_shown"),
        F.size(F.array_except("ids", "old_ids")).alias("n_new"))
