"""The members table, kept current from sign-up attempts and preference updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from reelrank.operators import users as us
from reelrank.schemas import GENRE_LIST
from reelrank.streaming.store import KeyedTable

_PATCH = StructType([StructField("patched_at", TimestampType()), StructField("seq", LongType())])
#: `genres_from` and `favorites_from` name the update that set a list; `signup_seq` the attempt that
#: added a member, null for those the table started with.
MEMBERS = StructType([
    StructField("user_id", LongType()), StructField("username", StringType()), StructField("email", StringType()),
    StructField("genres", GENRE_LIST), StructField("favorite_genres", GENRE_LIST),
    StructField("created_at", TimestampType()), StructField("signup_seq", LongType()),
    StructField("genres_from", _PATCH), StructField("favorites_from", _PATCH),
])


def _as_members(rows: DataFrame) -> DataFrame:
    lists = [F.col(f"preferences.{c}").alias(c) for c in ("genres", "favorite_genres")]
    return rows.select("user_id", "username", "email", *lists, "created_at", "signup_seq",
                       *[F.lit(None).cast(_PATCH).alias(c) for c in ("genres_from", "favorites_from")])


def _patched(stored: DataFrame, patches: DataFrame) -> DataFrame:
    """The rows of `stored` that `patches` name; each list is that of the newest update to supply it."""
    at = F.struct("patched_at", "seq")
    columns = (("genres", "genres_from"), ("favorite_genres", "favorites_from"))
    newest = patches.groupBy("user_id").agg(*[
        F.max(F.when(F.col(c).isNotNull(), F.struct(at.alias("at"), F.col(c).alias("list")))).alias(f"_{c}")
        for c, _ in columns])
    rows = stored.join(newest, "user_id")
    for c, source in columns:
        new = F.col(f"_{c}.at")
        newer = F.coalesce(new > F.col(source), new.isNotNull())
        rows = rows.withColumns({c: F.when(newer, F.col(f"_{c}.list")).otherwise(F.col(c)),
                                 source: F.when(newer, new).otherwise(F.col(source))})
    return rows.select(*MEMBERS.fieldNames())


def run_members_stream(spark: SparkSession, members: DataFrame, root: str, signups: DataFrame | None = None,
                       patches: DataFrame | None = None) -> KeyedTable:
    """Apply all that the feeds offer to one stored table, which starts as `members`.

    Attempts are decided against the members stored by then; decisions with their reasons go to
    `decisions`, updates that name none of the first members to `patches_rejected`. Both feeds run
    as one query with one checkpoint, so a stopped run goes on where it ended.
    """
    root = root.rstrip("/")
    table = KeyedTable(f"{root}/members", ["user_id"], MEMBERS)
    if table.is_empty(spark):
        table.commit(spark, 0, _as_members(members.withColumn("signup_seq", F.lit(None).cast("long"))))
    feeds = []
    if signups is not None:
        feeds.append(signups.select(F.lit("signup").alias("feed"), F.struct(*signups.columns).alias("signup")))
    if patches is not None:
        feeds.append(patches.select(F.lit("patch").alias("feed"), F.struct(*patches.columns).alias("patch")))
    feed = feeds[0] if len(feeds) == 1 else feeds[0].unionByName(feeds[1], allowMissingColumns=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        stored = table.read(spark, before=batch_id + 1)  # the first members are batch 0 of the table
        first = stored.filter("signup_seq IS NULL")
        changed = []
        if signups is not None:
            path = f"{root}/decisions/batch={batch_id}"
            us.register_users(stored, batch.filter("feed = 'signup'").select("signup.*")).write.mode("overwrite").parquet(path)
            top = first.agg(F.coalesce(F.max("user_id"), F.lit(0))).scalar()
            changed.append(_as_members(spark.read.parquet(path).filter("accepted").select(
                (top + F.col("seq")).alias("user_id"), "username", "email", "preferences",
                F.col("requested_at").alias("created_at"), F.col("seq").alias("signup_seq"))))
        if patches is not None:
            updates = batch.filter("feed = 'patch'").select("patch.*")
            changed.append(_patched(first, updates))
            (updates.join(first, "user_id", "left_anti").withColumn("reject_reason", F.lit("unknown user"))
             .write.mode("overwrite").parquet(f"{root}/patches_rejected/batch={batch_id}"))
        table.commit(spark, batch_id + 1, changed[0] if len(changed) == 1 else changed[0].unionByName(changed[1]))

    feed.writeStream.foreachBatch(handle).option("checkpointLocation", f"{root}/checkpoint").trigger(
        availableNow=True).start().awaitTermination()
    return table
