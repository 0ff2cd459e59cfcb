"""Member jobs: profile-page statistics, genre filters, sign-ups and preferences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.operators import ratings as rt
from reelrank.operators import users as ops
from reelrank.plans import inputs
from reelrank.plans.catalog import IMPORTED_CATALOG_SQL
from reelrank.plans.ratings import CURRENT_RATINGS_SQL
from reelrank.session import materialize
from reelrank.sources.tables import read_table

# One-decimal half-up rounding of x = sum / n on the exact binary value of x, with the
# two-sum error term of 16x + 4x (same arithmetic as the Spark expression).
USER_RATING_STATS_SQL = f"""
WITH per AS (SELECT user_id, count(*) AS n, sum(rating) / count(*) AS x
             FROM ({CURRENT_RATINGS_SQL}) GROUP BY user_id),
t AS (SELECT *, x * 16.0 AS a, x * 4.0 AS b, x * 16.0 + x * 4.0 AS s,
             CAST(floor(x * 10.0 + 0.5) AS DOUBLE) AS g FROM per),
e AS (SELECT *, (a - (s - (s - a))) + (b - (s - a)) AS err FROM t),
r AS (SELECT user_id, n,
             CASE WHEN (2 * (g + 1) - 1 < s) OR (2 * (g + 1) - 1 = s AND err >= 0) THEN g + 1
                  WHEN (2 * g - 1 < s) OR (2 * g - 1 = s AND err >= 0) THEN g
                  ELSE g - 1 END / 10.0 AS m FROM e)
SELECT m.user_id, coalesce(r.n, 0) AS n_ratings, coalesce(r.m, 0.0) AS mean_rating
FROM members m LEFT JOIN r USING (user_id)
"""

_RATED_GENRES_SQL = f"""
SELECT c.user_id, c.movie_id, c.rated_at, g.genre, g.pos
FROM ({CURRENT_RATINGS_SQL}) c
JOIN ({IMPORTED_CATALOG_SQL}) cat USING (movie_id),
LATERAL (SELECT unnest(cat.genres) AS genre, generate_subscripts(cat.genres, 1) - 1 AS pos) g
"""

USER_GENRE_COUNTS_SQL = f"""
SELECT user_id, genre, count(*) AS n FROM ({_RATED_GENRES_SQL}) GROUP BY user_id, genre
"""

FAVORITE_GENRE_SQL = f"""
WITH o AS (SELECT user_id, genre, -epoch_us(rated_at) AS t, movie_id, pos FROM ({_RATED_GENRES_SQL})),
f AS (SELECT *, row_number() OVER (PARTITION BY user_id, genre ORDER BY t, movie_id, pos) AS k,
             count(*) OVER (PARTITION BY user_id, genre) AS n FROM o),
b AS (SELECT user_id, genre, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, t DESC, movie_id DESC, pos DESC,
                                                 genre DESC) AS w
      FROM f WHERE k = 1)
SELECT m.user_id, coalesce(b.genre, 'N/A') AS favorite_genre
FROM members m LEFT JOIN (SELECT * FROM b WHERE w = 1) b USING (user_id)
"""

PROFILE_STATISTICS_SQL = f"""
SELECT s.user_id, s.n_ratings, s.mean_rating, f.favorite_genre
FROM ({USER_RATING_STATS_SQL}) s JOIN ({FAVORITE_GENRE_SQL}) f USING (user_id)
"""

RESOLVE_GENRE_FILTERS_SQL = r"""
SELECT r.request_id,
       CASE WHEN r.genres IS NOT NULL AND r.genres <> ''
            THEN list_filter(list_transform(string_split(r.genres, ','),
                                            lambda p: regexp_replace(p, '^\s+|\s+$', '', 'g')),
                             lambda p: p <> '')
            WHEN m.preferences IS NOT NULL
            THEN coalesce(m.preferences.favorite_genres, m.preferences.genres, CAST([] AS VARCHAR[]))
            ELSE CAST([] AS VARCHAR[]) END AS wanted_genres
FROM rec_requests r LEFT JOIN members m USING (user_id)
"""

MEMBER_PROFILE_PAGE_SQL = f"""
WITH rec AS (
  SELECT user_id, list(title ORDER BY rank) AS recent_titles
  FROM (SELECT r.user_id, r.rank, coalesce(c.title, 'Unknown Movie') AS title
        FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rated_at DESC, movie_id) AS rank
              FROM ({CURRENT_RATINGS_SQL})) r
        LEFT JOIN ({IMPORTED_CATALOG_SQL}) c USING (movie_id)
        WHERE r.rank <= 20)
  GROUP BY user_id)
SELECT m.user_id, m.username, m.email, m.preferences.genres AS genres,
       m.preferences.favorite_genres AS favorite_genres,
       p.n_ratings, p.mean_rating, p.favorite_genre,
       coalesce(rec.recent_titles, CAST([] AS VARCHAR[])) AS recent_titles
FROM members m JOIN ({PROFILE_STATISTICS_SQL}) p USING (user_id) LEFT JOIN rec USING (user_id)
"""

# Sign-ups decided one at a time, carrying the taken usernames and emails.
REGISTER_USERS_SQL = r"""
WITH RECURSIVE att AS (
  SELECT row_number() OVER (ORDER BY seq) AS i, seq,
         regexp_replace(username, '^\s+|\s+$', '', 'g') AS username, lower(email) AS email
  FROM signup_requests),
walk(i, taken_u, taken_e, ok) AS (
  SELECT 0, (SELECT list(username) FROM members), (SELECT list(email) FROM members), false
  UNION ALL
  SELECT a.i,
         CASE WHEN a.username <> '' AND a.email <> '' AND NOT list_contains(w.taken_u, a.username)
                   AND NOT list_contains(w.taken_e, a.email)
              THEN list_append(w.taken_u, a.username) ELSE w.taken_u END,
         CASE WHEN a.username <> '' AND a.email <> '' AND NOT list_contains(w.taken_u, a.username)
                   AND NOT list_contains(w.taken_e, a.email)
              THEN list_append(w.taken_e, a.email) ELSE w.taken_e END,
         coalesce(a.username <> '' AND a.email <> '' AND NOT list_contains(w.taken_u, a.username)
                  AND NOT list_contains(w.taken_e, a.email), false)
  FROM walk w JOIN att a ON a.i = w.i + 1)
SELECT a.seq, a.username, a.email, w.ok AS accepted
FROM att a JOIN walk w USING (i)
"""

MERGE_PREFERENCES_SQL = """
WITH p AS (SELECT * FROM preference_patches WHERE user_id IN (SELECT user_id FROM members)),
g AS (SELECT user_id, genres FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY patched_at DESC, seq DESC) AS rn
        FROM p WHERE genres IS NOT NULL) WHERE rn = 1),
f AS (SELECT user_id, favorite_genres FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY patched_at DESC, seq DESC) AS rn
        FROM p WHERE favorite_genres IS NOT NULL) WHERE rn = 1)
SELECT m.user_id, coalesce(g.genres, m.preferences.genres) AS genres,
       coalesce(f.favorite_genres, m.preferences.favorite_genres) AS favorite_genres
FROM members m LEFT JOIN g USING (user_id) LEFT JOIN f USING (user_id)
"""


def _members(spark, base):
    return read_table(spark, base, "members")


def user_rating_stats(spark: SparkSession, base: str) -> DataFrame:
    return ops.user_rating_stats(_members(spark, base), inputs.current_ratings(spark, base))


def user_genre_counts(spark: SparkSession, base: str) -> DataFrame:
    return ops.user_genre_counts(inputs.current_ratings(spark, base), inputs.catalog(spark, base))


def favorite_genre(spark: SparkSession, base: str) -> DataFrame:
    return ops.favorite_genre(_members(spark, base), inputs.current_ratings(spark, base),
                              inputs.catalog(spark, base))


def profile_statistics(spark: SparkSession, base: str) -> DataFrame:
    members = _members(spark, base)
    current = materialize(inputs.current_ratings(spark, base), "current_ratings")  # read twice
    stats = ops.user_rating_stats(members, current)
    fav = ops.favorite_genre(members, current, inputs.catalog(spark, base))
    return stats.join(fav, "user_id").select("user_id", "n_ratings", "mean_rating", "favorite_genre")


def resolve_genre_filters(spark: SparkSession, base: str) -> DataFrame:
    return ops.resolve_genre_filters(read_table(spark, base, "rec_requests"), _members(spark, base))


def member_profile_page(spark: SparkSession, base: str, n: int = 20) -> DataFrame:
    members = _members(spark, base)
    current = materialize(inputs.current_ratings(spark, base), "current_ratings")  # read three times
    catalog = inputs.catalog(spark, base)
    stats = ops.user_rating_stats(members, current).join(ops.favorite_genre(members, current, catalog), "user_id")
    recent = rt.recent_ratings(current, catalog, n).groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "title"))).alias("_r"))
    return (members.join(stats, "user_id").join(recent, "user_id", "left").select(
        "user_id", "username", "email", F.col("preferences.genres").alias("genres"),
        F.col("preferences.favorite_genres").alias("favorite_genres"), "n_ratings", "mean_rating",
        "favorite_genre",
        F.coalesce(F.transform("_r", lambda x: x["title"]), F.array().cast("array<string>")).alias("recent_titles")))


def register_users(spark: SparkSession, base: str) -> DataFrame:
    decided = ops.register_users(_members(spark, base), read_table(spark, base, "signup_requests"))
    return decided.select("seq", "username", "email", "accepted")


def register_users_job(spark: SparkSession, base: str, out_dir: str) -> dict:
    """Decide sign-ups, write the grown members table and the rejected attempts."""
    members = _members(spark, base)
    decided = ops.register_users(members, read_table(spark, base, "signup_requests"))
    decided.write.mode("overwrite").parquet(f"{out_dir}/signup_decisions")
    decided = spark.read.parquet(f"{out_dir}/signup_decisions")
    ops.accepted_members(members, decided).write.mode("overwrite").parquet(f"{out_dir}/members")
    decided.filter(~F.col("accepted")).write.mode("overwrite").parquet(f"{out_dir}/signups_rejected")
    return {"members": spark.read.parquet(f"{out_dir}/members").count(),
            "rejected": spark.read.parquet(f"{out_dir}/signups_rejected").count()}


def merge_preferences(spark: SparkSession, base: str) -> DataFrame:
    return ops.merge_preferences(_members(spark, base), read_table(spark, base, "preference_patches"))[0]


def merge_preferences_job(spark: SparkSession, base: str, out_dir: str) -> dict:
    """Write members with merged preferences and the patches rejected as unknown."""
    members = _members(spark, base)
    merged, rejected = ops.merge_preferences(members, read_table(spark, base, "preference_patches"))
    updated = members.join(merged, "user_id").select(
        "user_id", "username", "email",
        F.when(F.col("preferences").isNotNull() | F.coalesce("genres", "favorite_genres").isNotNull(),
               F.struct("genres", "favorite_genres")).alias("preferences"),
        "created_at")
    updated.write.mode("overwrite").parquet(f"{out_dir}/members")
    rejected.write.mode("overwrite").parquet(f"{out_dir}/patches_rejected")
    return {"members": spark.read.parquet(f"{out_dir}/members").count(),
            "rejected": spark.read.parquet(f"{out_dir}/patches_rejected").count()}
