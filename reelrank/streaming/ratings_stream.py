"""Stream jobs over the feed of submitted ratings.

One `foreachBatch` pipeline maintains the current ratings (last valid write per user
and movie) and, for the users a batch touches, any of these derived tables: per-user
rating statistics, the 20 newest ratings, favourite genres, liked-movie taste vectors
and refreshed recommendation lists; and per-movie rating sums kept by deltas. A batch
writes only the rows it changes.

Ordering is by (rated_at, seq), not arrival, so late events and replays need no
watermark and cannot change the result; batch boundaries, restarts (progress is in
the stream checkpoint) and retried batches (see `KeyedTable`) give the same
final tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from reelrank.operators import ratings as rt
from reelrank.operators import recommend as rec
from reelrank.operators import users as us
from reelrank.streaming.store import KeyedTable

CURRENT = StructType([StructField("user_id", LongType()), StructField("movie_id", LongType()),
                      StructField("rating", DoubleType()), StructField("rated_at", TimestampType()),
                      StructField("seq", LongType())])
USER_STATS = StructType([StructField("user_id", LongType()), StructField("n_ratings", LongType()),
                         StructField("sum_rating", DoubleType())])
RECENT = StructType([StructField("user_id", LongType()), StructField("rank", IntegerType()),
                     StructField("movie_id", LongType()), StructField("rating", DoubleType()),
                     StructField("rated_at", TimestampType()), StructField("title", StringType())])
PROFILES = StructType([StructField("user_id", LongType()), StructField("profile", ArrayType(DoubleType())),
                       StructField("n_liked", IntegerType()), StructField("n_matched", IntegerType())])
MOVIE_SUMS = StructType([StructField("movie_id", LongType()), StructField("sum_rating", DoubleType()),
                         StructField("n", LongType())])
FAVORITES = StructType([StructField("user_id", LongType()), StructField("favorite_genre", StringType())])
RECS = StructType([StructField("user_id", LongType()), StructField("rank", IntegerType()),
                   StructField("movie_id", LongType()), StructField("score", DoubleType()),
                   StructField("title", StringType()), StructField("genres", ArrayType(StringType())),
                   StructField("source", StringType())])

DERIVED = ("user_stats", "recent", "profiles", "movie_sums", "recs", "favorites")


class RatingStreamState:
    """The tables of one rating stream below `root`."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.current = KeyedTable(f"{self.root}/current", ["user_id", "movie_id"], CURRENT)
        self.user_stats = KeyedTable(f"{self.root}/user_stats", ["user_id"], USER_STATS)
        self.recent = KeyedTable(f"{self.root}/recent", ["user_id"], RECENT)
        self.profiles = KeyedTable(f"{self.root}/profiles", ["user_id"], PROFILES)
        self.movie_sums = KeyedTable(f"{self.root}/movie_sums", ["movie_id"], MOVIE_SUMS)
        self.recs = KeyedTable(f"{self.root}/recs", ["user_id"], RECS)
        self.favorites = KeyedTable(f"{self.root}/favorites", ["user_id"], FAVORITES)


def _process_batch(state: RatingStreamState, derive: tuple, fixed: dict, batch: DataFrame, batch_id: int) -> None:
    spark = batch.sparkSession

    def staged(rows: DataFrame, name: str) -> DataFrame:
        """`rows`, written once for all the steps of this batch that read them."""
        path = f"{state.root}/staging/{name}"
        rows.write.mode("overwrite").parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    valid = rt.validate_ratings(batch).filter("valid").select("seq", "user_id", "movie_id", "rating", "rated_at")
    first = state.current.is_empty(spark, batch_id)
    if not first:  # the first batch meets no earlier ratings, so it is read only once anyway
        valid = staged(valid, "events")
    if valid.isEmpty():
        return
    pairs = valid.select("user_id", "movie_id").distinct()
    old = state.current.read(spark, batch_id, near=pairs).join(pairs, ["user_id", "movie_id"], "left_semi")
    state.current.commit(spark, batch_id, rt.merge_current(old, valid))
    if not derive:
        return

    # Derived tables are worked out from all ratings of the batch's users.
    new = state.current.written(spark, batch_id)
    users = staged(new.select("user_id").distinct(), "users")
    mine = new if first else staged(
        state.current.read(spark, batch_id + 1, near=users).join(users, "user_id", "left_semi"), "ratings")

    def replace(table: KeyedTable, fresh: DataFrame) -> None:
        table.commit(spark, batch_id, fresh, users)

    if "user_stats" in derive:
        stats = mine.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.sum("rating").alias("sum_rating"))
        replace(state.user_stats, stats)
    if "recent" in derive:
        replace(state.recent, rt.recent_ratings(mine, fixed["catalog"], 20))
    if "favorites" in derive:
        replace(state.favorites, us.favorite_genre(users, mine, fixed["catalog"]))
    if "profiles" in derive or "recs" in derive:
        likes = rt.liked_movies(mine, fixed["catalog_ids"])
    if "profiles" in derive:
        replace(state.profiles, rec.liked_profiles(likes, fixed["movie_factors"]).filter("n_matched > 0"))
    if "movie_sums" in derive:
        # What the changed ratings add to each movie's sums.
        delta = (new.select("movie_id", "rating", F.lit(1).alias("c"))
                 .unionByName(old.select("movie_id", (-F.col("rating")).alias("rating"), F.lit(-1).alias("c")))
                 .groupBy("movie_id").agg(F.sum("rating").alias("d"), F.sum("c").alias("dc"))
                 .filter((F.col("d") != 0) | (F.col("dc") != 0)))
        merged = delta.join(state.movie_sums.read(spark, batch_id, near=delta), "movie_id", "left").select(
            "movie_id", (F.coalesce("sum_rating", F.lit(0.0)) + F.col("d")).alias("sum_rating"),
            (F.coalesce("n", F.lit(0)) + F.col("dc")).alias("n"))
        state.movie_sums.commit(spark, batch_id, merged)
    if "recs" in derive:
        mem = fixed["members"].join(users, "user_id", "left_semi")
        movie_factors = staged(fixed["movie_factors"], "movie_factors")  # else each use parses the vectors again
        replace(state.recs, rec.personalized_recommendations(
            mem, likes, fixed["catalog"], us.member_genre_filter(mem), fixed["user_factors"], movie_factors))


def run_rating_stream(spark: SparkSession, events: DataFrame, root: str, derive: tuple = (),
                      fixed: dict | None = None) -> RatingStreamState:
    """Process the whole available feed (trigger availableNow) and wait for it.

    `events` is a streaming DataFrame of rating events; progress is kept in
    `{root}/checkpoint`, so calling again resumes where the last run stopped.
    """
    state = RatingStreamState(root)
    fixed = fixed or {}

    def handle(batch: DataFrame, batch_id: int) -> None:
        _process_batch(state, derive, fixed, batch, batch_id)

    q = (events.writeStream.foreachBatch(handle).option("checkpointLocation", f"{state.root}/checkpoint")
         .trigger(availableNow=True).start())
    q.awaitTermination()
    return state


def run_quarantine_stream(spark: SparkSession, events: DataFrame, root: str) -> str:
    """Append each invalid event once to a Parquet quarantine table.

    Invalid events are de-duplicated by seq in the stream's state store (replays
    are exact copies), and the file sink's commit log makes appends exactly-once.
    """
    path = f"{root.rstrip('/')}/quarantine"
    bad = (rt.validate_ratings(events).filter(~F.col("valid"))
           .select("seq", "user_id", "movie_id", "rating", "rated_at", "reject_reason")
           .dropDuplicates(["seq"]))
    q = (bad.writeStream.format("parquet").option("path", path)
         .option("checkpointLocation", f"{root.rstrip('/')}/quarantine_checkpoint")
         .outputMode("append").trigger(availableNow=True).start())
    q.awaitTermination()
    return path
