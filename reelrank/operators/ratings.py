"""Rating operators: cleaning, validation, last-write-wins upserts, sampling, history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelrank.functions import ratings as rules
from reelrank.functions.vectors import unit_hash
from reelrank.session import materialize

CURRENT_COLUMNS = ["user_id", "movie_id", "rating", "rated_at", "seq"]


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """Training rows with both ids, a non-NaN rating in [0, 5]. Not de-duplicated."""
    ok = rules.usable_training_rating(F.col("user_id"), F.col("movie_id"), F.col("rating"))
    return ratings.filter(ok).select("user_id", "movie_id", "rating")


def validate_ratings(events: DataFrame) -> DataFrame:
    """Every event with `valid` and a `reject_reason` (null when valid)."""
    reason = rules.reject_reason(F.col("user_id"), F.col("movie_id"), F.col("rating"))
    return events.withColumn("reject_reason", reason).withColumn("valid", F.col("reject_reason").isNull())


def latest_order_key(rated_at: str = "rated_at", seq: str = "seq"):
    """One exact decimal key that orders events by (rated_at, seq).

    micros * 2^64 + (seq + 2^63) fits in decimal(38, 0) and keeps the aggregation a
    hash aggregate (a struct key would force a sort-based one).
    """
    shift = F.expr("CAST('18446744073709551616' AS DECIMAL(38,0))")
    offset = F.expr("CAST('9223372036854775808' AS DECIMAL(38,0))")
    return (F.unix_micros(rated_at).cast("decimal(38,0)") * shift
            + (F.col(seq).cast("decimal(38,0)") + offset))


def current_ratings(events: DataFrame) -> DataFrame:
    """Last valid write wins per (user, movie), ordered by (rated_at, seq).

    Arrival order is irrelevant, so replays and late events are harmless. The winner
    comes from `max_by` over one decimal ordering key: a partial hash aggregate runs
    before the shuffle, which bounds what a hot user or a replay storm sends over the
    network.
    """
    valid = events.filter(rules.is_valid_event(F.col("user_id"), F.col("movie_id"), F.col("rating")))
    keyed = valid.select("user_id", "movie_id", "rating", "rated_at", "seq", latest_order_key().alias("_k"))
    return keyed.groupBy("user_id", "movie_id").agg(
        F.max_by("rating", "_k").alias("rating"), F.max_by("rated_at", "_k").alias("rated_at"),
        F.max_by("seq", "_k").alias("seq"))


def merge_current(current: DataFrame, events: DataFrame) -> DataFrame:
    """Apply a batch of events to a current-ratings snapshot (same rule as above)."""
    as_events = current.select("seq", "user_id", "movie_id", "rating", "rated_at")
    return current_ratings(as_events.unionByName(events.select(*as_events.columns)))


def app_item_averages(current: DataFrame) -> DataFrame:
    return current.groupBy("movie_id").agg(
        F.avg("rating").alias("average_rating"), F.count(F.lit(1)).alias("total_ratings"))


def dataset_stats(clean: DataFrame, approximate: bool = False, rsd: float = 0.01) -> DataFrame:
    """Row count and distinct users and movies in one aggregation (one scan).

    With `approximate`, distinct counts use HyperLogLog++ sketches (relative
    standard deviation `rsd`), which merge partially and never shuffle the ids.
    """
    if approximate:
        users = F.approx_count_distinct("user_id", rsd)
        movies = F.approx_count_distinct("movie_id", rsd)
    else:
        users = F.countDistinct("user_id")
        movies = F.countDistinct("movie_id")
    return clean.agg(F.count(F.lit(1)).alias("n_ratings"), users.alias("n_users"),
                     movies.alias("n_movies"))


#: Rows that one task counts copies among; the table it fills for them takes some 250 MB.
_ROWS_PER_TASK = 1 << 20


def _gathered(rows: DataFrame, cols: list[str], n_rows: int | None) -> DataFrame:
    """`rows` with equal ones in one task, in as many tasks as `n_rows` need.

    Grouped as they lie, each task would first fill a table with nearly all the rows it reads,
    in vain. Numbers with a fraction don't decide the task where there are other columns, since
    grouping rewrites them and would shuffle again.
    """
    key = [c for c, kind in rows.select(*cols).dtypes if kind not in ("double", "float")] or cols
    if n_rows is None:
        return rows.repartition(*key)
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, -(-n_rows // _ROWS_PER_TASK)), *key)


def with_row_identity(rows: DataFrame, cols: list[str], n_rows: int | None = None) -> DataFrame:
    """Give each row a partition-independent identity: its values plus a copy number.

    Identical rows are indistinguishable, so numbering the copies 1..m gives the same
    multiset of identities however the data is split. Copies are rare; they are counted
    where equal rows have been gathered and re-expanded with `explode(sequence)`.
    `n_rows`, an upper bound of their number, only sizes the tasks.
    """
    counted = _gathered(rows, cols, n_rows).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return counted.select(*cols, F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))).alias("_copy"))


def _identity_hash(rows: DataFrame, cols: list[str], salt: str, seed: int):
    parts = [F.lit(salt), F.lit(seed)] + [F.col(c) for c in cols] + [F.col("_copy")]
    return unit_hash(*parts)


def sample_ratings(rows: DataFrame, fraction: float, seed: int = 42,
                   identity: list[str] | None = None, method: str = "hash") -> DataFrame:
    """Seeded Bernoulli sample without replacement, independent of partitioning.

    `rows` must carry `_copy` (see `with_row_identity`) unless `identity` already
    names a unique key. Each row is kept when its portable hash is below `fraction`.
    `method="random"` uses Spark's own `sample`, which needs no identity but depends
    on how the rows are partitioned.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError(f"fraction must lie in [0, 1], got {fraction}")
    if method == "random":
        return rows.sample(withReplacement=False, fraction=fraction, seed=seed)
    if method != "hash":
        raise ValueError(f"unknown sampling method {method!r}")
    cols = identity or [c for c in rows.columns if c != "_copy"]
    return rows.filter(_identity_hash(rows, cols, "sample", seed) < F.lit(fraction))


def split_ratings(rows: DataFrame, weights=(0.8, 0.2), seed: int = 42,
                  identity: list[str] | None = None, method: str = "hash") -> DataFrame:
    """Adds `part` ('train' or 'validation'): each row goes to train independently
    with probability weights[0] / sum(weights), decided by a salted portable hash."""
    w_train, w_val = weights
    if w_train < 0 or w_val < 0 or w_train + w_val <= 0:
        raise ValueError(f"bad weights {weights}")
    p = w_train / (w_train + w_val)
    if method == "random":
        train, validation = rows.randomSplit([w_train, w_val], seed)
        return train.withColumn("part", F.lit("train")).unionByName(validation.withColumn("part", F.lit("validation")))
    if method != "hash":
        raise ValueError(f"unknown split method {method!r}")
    cols = identity or [c for c in rows.columns if c != "_copy"]
    part = F.when(_identity_hash(rows, cols, "split", seed) < F.lit(p), "train").otherwise("validation")
    return rows.withColumn("part", part)


def liked_movies(current: DataFrame, catalog_ids: DataFrame, threshold: float = rules.LIKE_THRESHOLD) -> DataFrame:
    """Current ratings >= threshold whose movie the catalog still has (a semi join)."""
    likes = current.filter(F.col("rating") >= threshold)
    return likes.join(catalog_ids, "movie_id", "left_semi").select("user_id", "movie_id", "rating")


def rank_within(df: DataFrame, group: str, order: list, out: str = "rank") -> DataFrame:
    """1-based row number inside each group by `order`, robust to a hot group.

    Rows are range-partitioned on (group, order), which splits a large group over several
    tasks; each task numbers its rows locally and a small table of per-task counts supplies
    each slice's offset. The numbered rows are written once (below the shared checkpoint
    folder) so both uses see the same numbering.
    """
    order_cols = [group] + list(order)
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    sorted_rows = materialize(df.repartitionByRange(n, *order_cols)
                              .sortWithinPartitions(*order_cols)
                              .withColumn("_pid", F.spark_partition_id())
                              .withColumn("_pos", F.monotonically_increasing_id()), "ranked_rows")
    slices = sorted_rows.groupBy("_pid", group).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    ranked = sorted_rows.join(slices, ["_pid", group])
    return ranked.withColumn(out, (F.col("_pos") - F.col("_first") + F.col("_offset") + 1)).drop(
        "_pid", "_pos", "_first", "_cnt", "_offset")


def rating_history(current: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every current rating, newest first per user, with catalog details (left join)."""
    cat = catalog.select("movie_id", "title", "genres", "release_year")
    joined = current.join(cat, "movie_id", "left")
    ranked = rank_within(joined, "user_id", [F.col("rated_at").desc(), F.col("movie_id")])
    return ranked.select("user_id", F.col("rank").cast("int").alias("rank"), "movie_id", "rating", "rated_at", "title", "genres",
                         "release_year")


UNKNOWN_TITLE = "Unknown Movie"


def recent_ratings(current: DataFrame, catalog: DataFrame, n: int = 20) -> DataFrame:
    """Each user's n newest current ratings with titles (`Unknown Movie` if missing).

    The rank filter with a literal n becomes a WindowGroupLimit: every task keeps at
    most n rows per user before the shuffle, so a hot user sends n rows per task.
    """
    w = Window.partitionBy("user_id").orderBy(F.col("rated_at").desc(), F.col("movie_id"))
    newest = (current.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n))
    titles = catalog.select("movie_id", "title")
    return newest.join(titles, "movie_id", "left").select(
        "user_id", F.col("rank").cast("int").alias("rank"), "movie_id", "rating", "rated_at",
        F.coalesce("title", F.lit(UNKNOWN_TITLE)).alias("title"))
