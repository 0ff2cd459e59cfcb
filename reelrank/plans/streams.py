"""Stream jobs run over a folder of tables: the feed tables are read as streams, the
rest as fixed tables, and each job runs to the end of the available feed in a fresh
folder below the shared checkpoint folder, then returns its final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions import numeric
from reelrank.plans import inputs, profiles, ratings, recommend
from reelrank.session import scratch_path
from reelrank.sources.tables import read_table, stream_table
from reelrank.streaming import members_stream, ratings_stream, visits_stream


# After the whole feed, each stream's table equals a batch job's answer.
STREAM_RATING_UPSERTS_SQL = ratings.UPSERT_RATINGS_SQL
STREAM_ITEM_AVERAGES_SQL = ratings.APP_ITEM_AVERAGES_SQL
STREAM_USER_RATING_STATS_SQL = profiles.USER_RATING_STATS_SQL
STREAM_RECENT_RATINGS_SQL = ratings.RECENT_RATINGS_SQL
STREAM_LIKED_PROFILES_SQL = recommend.LIKED_TASTE_PROFILES_SQL
STREAM_USER_REGISTRATION_SQL = profiles.REGISTER_USERS_SQL
STREAM_PREFERENCE_MERGE_SQL = profiles.MERGE_PREFERENCES_SQL
STREAM_RATING_QUARANTINE_SQL = """
SELECT DISTINCT seq, user_id, movie_id, rating, rated_at, reject_reason FROM (
  SELECT *, CASE WHEN user_id IS NULL THEN 'missing user_id'
                 WHEN movie_id IS NULL THEN 'missing movie_id'
                 WHEN rating IS NULL THEN 'missing rating'
                 WHEN isnan(rating) THEN 'rating is NaN'
                 WHEN rating < 0.5 OR rating > 5 THEN 'rating outside 0.5..5'
                 WHEN rating * 2 <> floor(rating * 2) THEN 'rating not a multiple of 0.5'
            END AS reject_reason
  FROM rating_events) e
WHERE reject_reason IS NOT NULL
"""
STREAM_RECOMMENDATION_REFRESH_SQL = f"""
SELECT * FROM ({recommend.PERSONALIZED_RECOMMENDATIONS_SQL})
WHERE user_id IN (SELECT user_id FROM ({ratings.UPSERT_RATINGS_SQL}))
"""


def _fixed(spark, base, *names):
    out = {}
    if "catalog" in names:
        out["catalog"] = inputs.catalog(spark, base)
        out["catalog_ids"] = inputs.catalog_ids(spark, base)
    if "factors" in names:
        out["movie_factors"] = inputs.movie_factors(spark, base)
        out["user_factors"] = inputs.user_factors(spark, base)
    if "members" in names:
        out["members"] = read_table(spark, base, "members")
    return out


def _run(spark, base, job, derive=(), fixed=None, root=None, max_files=None):
    root = root or scratch_path(spark, job)
    events = stream_table(spark, base, "rating_events", max_files)
    return ratings_stream.run_rating_stream(spark, events, root, derive, fixed)


def stream_rating_upserts(spark: SparkSession, base: str, root: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    return _run(spark, base, "stream_rating_upserts", root=root, max_files=max_files).current.read(spark)


def stream_rating_quarantine(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    root = root or scratch_path(spark, "stream_rating_quarantine")
    path = ratings_stream.run_quarantine_stream(spark, stream_table(spark, base, "rating_events"), root)
    return spark.read.parquet(path).select("seq", "user_id", "movie_id", "rating", "rated_at", "reject_reason")


def stream_item_averages(spark: SparkSession, base: str, root: str | None = None,
                         max_files: int | None = None) -> DataFrame:
    state = _run(spark, base, "stream_item_averages", ("movie_sums",), root=root, max_files=max_files)
    return state.movie_sums.read(spark).select(
        "movie_id", (F.col("sum_rating") / F.col("n")).alias("average_rating"), F.col("n").alias("total_ratings"))


def stream_user_rating_stats(spark: SparkSession, base: str, root: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    state = _run(spark, base, "stream_user_rating_stats", ("user_stats",), root=root, max_files=max_files)
    stats = state.user_stats.read(spark)
    members = read_table(spark, base, "members").select("user_id")
    j = members.join(stats, "user_id", "left")
    n = F.coalesce("n_ratings", F.lit(0)).cast("bigint")
    mean = F.when(n == 0, F.lit(0.0)).otherwise(numeric.round_half_up_exact_1(F.col("sum_rating") / F.col("n_ratings")))
    return j.select("user_id", n.alias("n_ratings"), mean.alias("mean_rating"))


def stream_recent_ratings(spark: SparkSession, base: str, root: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    state = _run(spark, base, "stream_recent_ratings", ("recent",), _fixed(spark, base, "catalog"), root=root,
                 max_files=max_files)
    return state.recent.read(spark)


def stream_liked_profiles(spark: SparkSession, base: str, root: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    state = _run(spark, base, "stream_liked_profiles", ("profiles",), _fixed(spark, base, "catalog", "factors"),
                 root=root, max_files=max_files)
    return state.profiles.read(spark).select("user_id", "profile", "n_liked", "n_matched")


def stream_recommendation_refresh(spark: SparkSession, base: str, root: str | None = None,
                                  max_files: int | None = None) -> DataFrame:
    fixed = _fixed(spark, base, "catalog", "factors", "members")
    state = _run(spark, base, "stream_recommendation_refresh", ("recs",), fixed, root=root, max_files=max_files)
    return state.recs.read(spark)


def _members_table(spark: SparkSession, base: str, root: str, signups: bool = True, patches: bool = True) -> DataFrame:
    return members_stream.run_members_stream(
        spark, read_table(spark, base, "members"), root,
        stream_table(spark, base, "signup_requests") if signups else None,
        stream_table(spark, base, "preference_patches") if patches else None).read(spark)


def stream_user_registration(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Every attempt with its decision; accepted users join the stored members table."""
    root = root or scratch_path(spark, "stream_user_registration")
    _members_table(spark, base, root, patches=False)
    return spark.read.parquet(f"{root}/decisions").select("seq", "username", "email", "accepted")


def stream_preference_merge(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The lists in the stored members table after all preference updates."""
    table = _members_table(spark, base, root or scratch_path(spark, "stream_preference_merge"), signups=False)
    return table.select("user_id", "genres", "favorite_genres")


def stream_members_table(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The one members table after both feeds: accepted sign-ups added, lists updated."""
    table = _members_table(spark, base, root or scratch_path(spark, "stream_members_table"))
    return table.select("user_id", "username", "email", "genres", "favorite_genres", "created_at", "signup_seq")


def stream_member_profile_page(spark: SparkSession, base: str, root: str | None = None,
                               max_files: int | None = None) -> DataFrame:
    """The profile page for every member, kept current from the rating feed: rating
    count and one-decimal mean, favourite genre and the 20 newest titles, each
    recomputed only for the users a batch touches."""
    fixed = _fixed(spark, base, "catalog")
    state = _run(spark, base, "stream_member_profile_page", ("user_stats", "favorites", "recent"), fixed,
                 root=root, max_files=max_files)
    members = read_table(spark, base, "members")
    stats = state.user_stats.read(spark)
    fav = state.favorites.read(spark)
    recent = state.recent.read(spark).groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "title"))).alias("_r"))
    n = F.coalesce("n_ratings", F.lit(0)).cast("bigint")
    mean = F.when(n == 0, F.lit(0.0)).otherwise(numeric.round_half_up_exact_1(F.col("sum_rating") / F.col("n_ratings")))
    return (members.join(stats, "user_id", "left").join(fav, "user_id", "left").join(recent, "user_id", "left")
            .select("user_id", "username", "email", F.col("preferences.genres").alias("genres"),
                    F.col("preferences.favorite_genres").alias("favorite_genres"), n.alias("n_ratings"),
                    mean.alias("mean_rating"), F.coalesce("favorite_genre", F.lit("N/A")).alias("favorite_genre"),
                    F.coalesce(F.transform("_r", lambda x: x["title"]), F.array().cast("array<string>"))
                    .alias("recent_titles")))


STREAM_MEMBER_PROFILE_PAGE_SQL = profiles.MEMBER_PROFILE_PAGE_SQL


STREAM_APP_VISITS_SQL = r"""
WITH e AS (SELECT *, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS act,
                  CASE WHEN logged_at <= lag(logged_at) OVER w + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS fresh
           FROM session_log WHERE session_id IS NOT NULL WINDOW w AS (PARTITION BY session_id ORDER BY logged_at, entry)),
v AS (SELECT *, sum(fresh) OVER (PARTITION BY session_id ORDER BY logged_at, entry) AS visit FROM e)
SELECT session_id, min(logged_at) AS started_at, max(logged_at) AS ended_at, count(*) AS n_entries,
       count(*) FILTER (act = 'refresh') AS n_lists,
       count(*) FILTER (act = 'rate' AND user_id IS NOT NULL AND movie_id IS NOT NULL AND NOT isnan(rating)
                        AND rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2)) AS n_ratings
FROM v GROUP BY session_id, visit
"""


def stream_app_visits(spark: SparkSession, base: str, root: str | None = None, max_files: int | None = None) -> DataFrame:
    """Every visit of the session log, kept current as entries arrive, late ones included."""
    log = stream_table(spark, base, "session_log", max_files)
    return visits_stream.run_visits_stream(spark, log, root or scratch_path(spark, "stream_app_visits")).read(spark)
