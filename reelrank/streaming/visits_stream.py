"""Visits to the app, kept current from the live session log.

A visit lasts until 30 minutes pass without an entry. What is stored is one row per visit; a
batch's entries are merged with the stored visits of the same sessions as if each visit were
one long entry. So a late entry may extend a visit or join two, however late it comes, and no
entry is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from reelrank.functions import ratings as rules
from reelrank.functions import text
from reelrank.streaming.store import KeyedTable

IDLE_MINUTES = 30
COUNTS = ["n_entries", "n_lists", "n_ratings"]
VISITS = StructType([StructField("session_id", LongType()), StructField("started_at", TimestampType()),
                     StructField("ended_at", TimestampType()), *[StructField(c, LongType()) for c in COUNTS]])


def entries_as_visits(log: DataFrame) -> DataFrame:
    """Each entry of a known session as a visit of one moment."""
    action = F.lower(text.strip_space(F.col("action")))
    rated = (action == "rate") & rules.is_valid_event(F.col("user_id"), F.col("movie_id"), F.col("rating"))
    as_count = lambda flag: F.coalesce(flag, F.lit(False)).cast("long")
    return log.filter("session_id IS NOT NULL").select(
        "session_id", F.col("logged_at").alias("started_at"), F.col("logged_at").alias("ended_at"), F.lit(1).cast("long").alias("n_entries"),
        as_count(action == "refresh").alias("n_lists"), as_count(rated).alias("n_ratings"))


def merge_visits(visits: DataFrame) -> DataFrame:
    """Join the visits of a session that lie at most 30 idle minutes apart."""
    lasting = F.unix_micros("ended_at") - F.unix_micros("started_at") + IDLE_MINUTES * 60_000_000
    window = F.session_window("started_at", F.concat(lasting.cast("string"), F.lit(" microseconds")))
    return visits.groupBy("session_id", window).agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), *[F.sum(c).alias(c) for c in COUNTS]).drop("session_window")


def run_visits_stream(spark: SparkSession, log: DataFrame, root: str) -> KeyedTable:
    """Take in all that `log` offers; calling again with the same `root` goes on where the last run stopped."""
    root = root.rstrip("/")
    table = KeyedTable(f"{root}/visits", ["session_id"], VISITS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = merge_visits(entries_as_visits(batch))
        touched = new.select("session_id").distinct()
        stored = table.read(spark, batch_id, near=touched).join(touched, "session_id", "left_semi")
        table.commit(spark, batch_id, merge_visits(stored.unionByName(new)))

    log.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/checkpoint").trigger(
        availableNow=True).start().awaitTermination()
    return table
