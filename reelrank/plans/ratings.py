"""Rating jobs: cleaning, validation, current ratings, sampling and histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import ratings as ops
from reelrank.plans import inputs
from reelrank.plans.catalog import IMPORTED_CATALOG_SQL
from reelrank.sources.tables import read_table

CLEAN_RATINGS_SQL = """
SELECT user_id, movie_id, rating FROM movie_ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
  AND NOT isnan(rating) AND rating BETWEEN 0 AND 5
"""

VALIDATE_RATING_EVENTS_SQL = """
SELECT seq, user_id, movie_id, rating, reason IS NULL AS valid, reason AS reject_reason
FROM (SELECT *, CASE WHEN user_id IS NULL THEN 'missing user_id'
                     WHEN movie_id IS NULL THEN 'missing movie_id'
                     WHEN rating IS NULL THEN 'missing rating'
                     WHEN isnan(rating) THEN 'rating is NaN'
                     WHEN rating < 0.5 OR rating > 5 THEN 'rating outside 0.5..5'
                     WHEN rating * 2 <> floor(rating * 2) THEN 'rating not a multiple of 0.5'
                END AS reason
      FROM rating_events) e
"""

VALID_EVENTS_SQL = """
SELECT * FROM rating_events
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
  AND rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2)
"""

CURRENT_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating, rated_at, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_at DESC, seq DESC) AS rn
  FROM ({VALID_EVENTS_SQL})) t
WHERE rn = 1
"""

UPSERT_RATINGS_SQL = f"SELECT * FROM ({CURRENT_RATINGS_SQL})"

APP_ITEM_AVERAGES_SQL = f"""
SELECT movie_id, avg(rating) AS average_rating, count(*) AS total_ratings
FROM ({CURRENT_RATINGS_SQL}) GROUP BY movie_id
"""

DATASET_STATS_SQL = f"""
SELECT count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies
FROM ({CLEAN_RATINGS_SQL})
"""

_CATALOG_IDS_SQL = r"""
SELECT DISTINCT movie_id FROM movie_catalog
WHERE title IS NOT NULL
  AND regexp_replace(CASE WHEN regexp_matches(title, '(.+)\s+\((\d{4})\)$')
                          THEN regexp_extract(title, '(.+)\s+\((\d{4})\)$', 1) ELSE title END,
                     '^\s+|\s+$', '', 'g') <> ''
"""

LIKED_MOVIES_SQL = f"""
SELECT user_id, movie_id, rating FROM ({CURRENT_RATINGS_SQL})
WHERE rating >= 3.5 AND movie_id IN ({_CATALOG_IDS_SQL})
"""

_PORTABLE_HASH_SQL = """(CAST(concat('0x', substr(md5(concat_ws(':', '{salt}', '{seed}', user_id, movie_id,
          rating, epoch_us(rated_ts), copy)), 1, 8)) AS BIGINT) / 4294967296.0)"""

_IDENTIFIED_SQL = f"""
SELECT user_id, movie_id, rating, rated_ts,
       row_number() OVER (PARTITION BY user_id, movie_id, rating, rated_ts) AS copy
FROM movie_ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
  AND NOT isnan(rating) AND rating BETWEEN 0 AND 5
"""

SAMPLE_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating FROM ({_IDENTIFIED_SQL})
WHERE {_PORTABLE_HASH_SQL.format(salt='sample', seed=42)} < 0.001
"""

SPLIT_RATINGS_SQL = f"""
SELECT user_id, movie_id, rating,
       CASE WHEN {_PORTABLE_HASH_SQL.format(salt='split', seed=42)} < 0.8 THEN 'train' ELSE 'validation' END AS part
FROM ({_IDENTIFIED_SQL})
"""

RECENT_RATINGS_SQL = f"""
WITH cur AS ({CURRENT_RATINGS_SQL}),
cat AS (SELECT DISTINCT movie_id, title FROM ({{catalog}})),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, movie_id) AS rank FROM cur)
SELECT r.user_id, CAST(r.rank AS INTEGER) AS rank, r.movie_id, r.rating, r.rated_at,
       coalesce(cat.title, 'Unknown Movie') AS title
FROM r LEFT JOIN cat USING (movie_id) WHERE r.rank <= 20
""".replace("{catalog}", IMPORTED_CATALOG_SQL)

RATING_HISTORY_SQL = f"""
WITH cur AS ({CURRENT_RATINGS_SQL}),
cat AS (SELECT movie_id, title, genres, release_year FROM ({{catalog}})),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, movie_id) AS rank FROM cur)
SELECT r.user_id, CAST(r.rank AS INTEGER) AS rank, r.movie_id, r.rating, r.rated_at, cat.title, cat.genres,
       cat.release_year
FROM r LEFT JOIN cat USING (movie_id)
""".replace("{catalog}", IMPORTED_CATALOG_SQL)

# The fraction the registered sample job draws: the trainer's.
DEFAULT_FRACTION = 0.001


def clean_ratings(spark: SparkSession, base: str) -> DataFrame:
    return inputs.clean_training(spark, base)


def validate_rating_events(spark: SparkSession, base: str) -> DataFrame:
    checked = ops.validate_ratings(read_table(spark, base, "rating_events"))
    return checked.select("seq", "user_id", "movie_id", "rating", "valid", "reject_reason")


def quarantine_rejected_events(spark: SparkSession, base: str, out_dir: str) -> int:
    """Write rejected events with their reason to `{out_dir}/quarantine`; returns the count."""
    checked = ops.validate_ratings(read_table(spark, base, "rating_events"))
    checked.filter(~F.col("valid")).drop("valid").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/quarantine").count()


def upsert_ratings(spark: SparkSession, base: str) -> DataFrame:
    return inputs.current_ratings(spark, base)


def upsert_ratings_job(spark: SparkSession, base: str, store_dir: str) -> int:
    """Write the current-ratings table. Re-running gives the same table, because the
    rule is order-free and the write replaces the previous contents."""
    inputs.current_ratings(spark, base).write.mode("overwrite").parquet(store_dir)
    return spark.read.parquet(store_dir).count()


def app_item_averages(spark: SparkSession, base: str) -> DataFrame:
    return ops.app_item_averages(inputs.current_ratings(spark, base))


def dataset_stats(spark: SparkSession, base: str) -> DataFrame:
    return ops.dataset_stats(inputs.clean_training(spark, base))


def approx_dataset_stats(spark: SparkSession, base: str) -> DataFrame:
    return ops.dataset_stats(inputs.clean_training(spark, base), approximate=True)


def identified_clean_ratings(spark: SparkSession, base: str) -> DataFrame:
    """Clean training rows with a partition-independent identity (values + copy no.)."""
    raw = read_table(spark, base, "movie_ratings")
    clean = raw.filter(ops.rules.usable_training_rating(F.col("user_id"), F.col("movie_id"), F.col("rating")))
    keyed = clean.select("user_id", "movie_id", "rating", F.unix_micros("rated_ts").alias("ts"))
    return ops.with_row_identity(keyed, ["user_id", "movie_id", "rating", "ts"], inputs.row_count(spark, base, "movie_ratings"))


def sample_ratings(spark: SparkSession, base: str, fraction: float = DEFAULT_FRACTION, seed: int = 42) -> DataFrame:
    rows = identified_clean_ratings(spark, base)
    return ops.sample_ratings(rows, fraction, seed, identity=["user_id", "movie_id", "rating", "ts"]).select(
        "user_id", "movie_id", "rating")


def split_ratings(spark: SparkSession, base: str, weights=(0.8, 0.2), seed: int = 42) -> DataFrame:
    rows = identified_clean_ratings(spark, base)
    return ops.split_ratings(rows, weights, seed, identity=["user_id", "movie_id", "rating", "ts"]).select(
        "user_id", "movie_id", "rating", "part")


def liked_movies(spark: SparkSession, base: str) -> DataFrame:
    return ops.liked_movies(inputs.current_ratings(spark, base), inputs.catalog_ids(spark, base))


def rating_history(spark: SparkSession, base: str) -> DataFrame:
    return ops.rating_history(inputs.current_ratings(spark, base), inputs.catalog(spark, base))


def recent_ratings(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    return ops.recent_ratings(inputs.current_ratings(spark, base), inputs.catalog(spark, base), n)
