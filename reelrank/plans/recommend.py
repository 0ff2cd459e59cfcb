"""Factor-file and recommendation jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.functions.vectors import LIST_TEXT, NUMBER, TUPLE_TEXT
from reelrank.operators import factors as fx
from reelrank.operators import ratings as rt
from reelrank.operators import recommend as rec
from reelrank.operators import sessions
from reelrank.operators import users as us
from reelrank.plans import inputs
from reelrank.plans.catalog import IMPORTED_CATALOG_SQL
from reelrank.plans.profiles import RESOLVE_GENRE_FILTERS_SQL
from reelrank.plans.ratings import LIKED_MOVIES_SQL
from reelrank.sources.tables import read_table

_CLEAN_TEXT = r"""regexp_replace(regexp_replace(regexp_replace(features, '^\s+|\s+$', '', 'g'),
                  '^"+|"+$', '', 'g'), '^''+|''+$', '', 'g')"""

_LINES_SQL = f"""
SELECT side, id, valid,
       CASE WHEN valid THEN list_transform(regexp_extract_all(s, '{NUMBER}'),
                                           lambda x: CAST(CAST(x AS DOUBLE) AS FLOAT)) END AS features
FROM (SELECT side, id, s, coalesce(regexp_matches(s, '{LIST_TEXT}') OR regexp_matches(s, '{TUPLE_TEXT}'), false)
             AS valid
      FROM (SELECT 'user' AS side, id, {_CLEAN_TEXT} AS s FROM user_vectors
            UNION ALL SELECT 'movie' AS side, id, {_CLEAN_TEXT} AS s FROM movie_vectors))
"""

LOAD_FACTORS_SQL = f"""
SELECT side, id, features, CAST(len(features) AS INTEGER) AS n_dims FROM ({_LINES_SQL}) WHERE valid
"""

FACTOR_PARSE_REPORT_SQL = f"""
SELECT side, n_dims, CAST(sum(n) AS BIGINT) AS n_lines FROM (
  SELECT side, CAST(CASE WHEN valid THEN len(features) ELSE -1 END AS INTEGER) AS n_dims, 1 AS n
  FROM ({_LINES_SQL})
  UNION ALL SELECT 'user', -1, 0 UNION ALL SELECT 'movie', -1, 0)
GROUP BY side, n_dims
"""

FACTOR_INFO_USERS_SQL = f"""
WITH f AS (SELECT id AS user_id, n_dims FROM ({LOAD_FACTORS_SQL}) WHERE side = 'user')
SELECT u.user_id, f.user_id IS NOT NULL AS found, CAST(coalesce(f.n_dims, 0) AS INTEGER) AS n_dims
FROM (SELECT DISTINCT user_id FROM rec_requests WHERE user_id IS NOT NULL) u LEFT JOIN f USING (user_id)
"""

FACTOR_INFO_MOVIES_SQL = f"""
WITH f AS (SELECT id AS movie_id, n_dims FROM ({LOAD_FACTORS_SQL}) WHERE side = 'movie'),
ids AS (SELECT DISTINCT movie_id FROM (SELECT unnest(liked_movie_ids) AS movie_id FROM rec_requests)
        WHERE movie_id IS NOT NULL)
SELECT ids.movie_id, f.movie_id IS NOT NULL AS found, CAST(coalesce(f.n_dims, 0) AS INTEGER) AS n_dims
FROM ids LEFT JOIN f USING (movie_id)
"""

MODEL_STATS_SQL = f"""
WITH f AS ({LOAD_FACTORS_SQL})
SELECT (SELECT count(*) FROM f WHERE side = 'user') AS n_users,
       (SELECT count(*) FROM f WHERE side = 'movie') AS n_movies,
       CAST(coalesce((SELECT n_dims FROM f WHERE side = 'user' ORDER BY id LIMIT 1), 0) AS INTEGER) AS n_dims,
       coalesce((SELECT list(id ORDER BY id) FROM (SELECT id FROM f WHERE side = 'user' ORDER BY id LIMIT 10)),
                CAST([] AS BIGINT[])) AS sample_user_ids,
       coalesce((SELECT list(id ORDER BY id) FROM (SELECT id FROM f WHERE side = 'movie' ORDER BY id LIMIT 10)),
                CAST([] AS BIGINT[])) AS sample_movie_ids
"""

_USABLE_MOVIES_SQL = f"SELECT id AS movie_id, features FROM ({LOAD_FACTORS_SQL}) WHERE side = 'movie' AND n_dims = 10"

REQUEST_TASTE_PROFILES_SQL = f"""
WITH liked AS (SELECT DISTINCT request_id, movie_id
               FROM (SELECT request_id, unnest(liked_movie_ids) AS movie_id FROM rec_requests)
               WHERE movie_id IS NOT NULL),
m AS (SELECT l.request_id, v.features FROM liked l JOIN ({_USABLE_MOVIES_SQL}) v USING (movie_id)),
e AS (SELECT request_id, i, avg(CAST(features[i] AS DOUBLE)) AS a
      FROM m, range(1, 11) r(i) GROUP BY request_id, i),
n AS (SELECT request_id, CAST(count(*) AS INTEGER) AS n_matched FROM m GROUP BY request_id)
SELECT e.request_id, list(a ORDER BY i) AS profile, any_value(n.n_matched) AS n_matched
FROM e JOIN n USING (request_id) GROUP BY e.request_id
"""

LIKED_TASTE_PROFILES_SQL = f"""
WITH liked AS ({LIKED_MOVIES_SQL}),
m AS (SELECT l.user_id, v.features FROM liked l JOIN ({_USABLE_MOVIES_SQL}) v USING (movie_id)),
e AS (SELECT user_id, i, avg(CAST(features[i] AS DOUBLE)) AS a FROM m, range(1, 11) r(i) GROUP BY user_id, i),
n AS (SELECT user_id, CAST(count(*) AS INTEGER) AS n_matched FROM m GROUP BY user_id),
l AS (SELECT user_id, CAST(count(*) AS INTEGER) AS n_liked FROM liked GROUP BY user_id)
SELECT e.user_id, list(a ORDER BY i) AS profile, any_value(l.n_liked) AS n_liked, any_value(n.n_matched) AS n_matched
FROM e JOIN n USING (user_id) JOIN l USING (user_id) GROUP BY e.user_id
"""

RESOLVE_PROFILES_SQL = f"""
WITH p AS ({REQUEST_TASTE_PROFILES_SQL}),
u AS (SELECT id AS user_id, CAST(features AS DOUBLE[]) AS tv FROM ({LOAD_FACTORS_SQL}) WHERE side = 'user')
SELECT r.request_id,
       CASE WHEN p.profile IS NOT NULL THEN 'profile' WHEN u.tv IS NOT NULL THEN 'trained' ELSE 'cold_start' END
         AS source,
       coalesce(p.profile, u.tv) AS vector
FROM rec_requests r LEFT JOIN p USING (request_id) LEFT JOIN u USING (user_id)
"""

_POOL_SQL = f"SELECT id AS movie_id FROM ({LOAD_FACTORS_SQL}) WHERE side = 'movie' ORDER BY id LIMIT 100"

COLD_START_RECOMMENDATIONS_SQL = f"""
WITH c AS (SELECT r.request_id, coalesce(r.result_limit, 10) AS k
           FROM rec_requests r JOIN ({RESOLVE_PROFILES_SQL}) p USING (request_id) WHERE p.source = 'cold_start'),
o AS (SELECT c.request_id, c.k, pool.movie_id,
             row_number() OVER (PARTITION BY c.request_id
                                ORDER BY md5(concat_ws(':', '42', c.request_id, pool.movie_id)), pool.movie_id) AS rank
      FROM c, ({_POOL_SQL}) pool)
SELECT request_id, CAST(rank AS INTEGER) AS rank, movie_id, 4.0::DOUBLE AS score FROM o WHERE rank <= k
"""

# Dot product over the common leading length, summed in index order, rounded half up.
_SCORE = """floor(list_reduce(list_transform(range(1, greatest(len(a), len(b)) + 1),
                      lambda i: coalesce(CAST(a[i] AS DOUBLE) * CAST(b[i] AS DOUBLE), 0.0)),
                      lambda acc, x: acc + x, 0.0) * 10000 + 0.5) / 10000"""

_ALL_MOVIES_SQL = f"SELECT id AS movie_id, features AS b FROM ({LOAD_FACTORS_SQL}) WHERE side = 'movie'"

RECOMMEND_FROM_FACTORS_SQL = f"""
WITH q AS (SELECT p.request_id, p.source, p.vector AS a, coalesce(r.result_limit, 10) AS k, r.liked_movie_ids
           FROM ({RESOLVE_PROFILES_SQL}) p JOIN rec_requests r USING (request_id)
           WHERE p.source <> 'cold_start'),
s AS (SELECT q.request_id, q.source, q.k, m.movie_id, {_SCORE} AS score
      FROM q, ({_ALL_MOVIES_SQL}) m
      WHERE NOT coalesce(list_contains(q.liked_movie_ids, m.movie_id), false)),
r AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY score DESC, movie_id) AS rank FROM s)
SELECT request_id, CAST(rank AS INTEGER) AS rank, movie_id, score, source FROM r WHERE rank <= k
UNION ALL
SELECT request_id, rank, movie_id, score, 'fallback_shuffled' AS source FROM ({COLD_START_RECOMMENDATIONS_SQL})
"""

TOP_K_FROM_FACTORS_SQL = f"""
WITH q AS (SELECT id AS user_id, CAST(features AS DOUBLE[]) AS a FROM ({LOAD_FACTORS_SQL}) WHERE side = 'user'),
s AS (SELECT q.user_id, m.movie_id, {_SCORE} AS score FROM q, ({_ALL_MOVIES_SQL}) m),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank FROM s)
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, score FROM r WHERE rank <= 10
"""

MEMBER_PROFILE_TIERS_SQL = f"""
WITH liked AS ({LIKED_MOVIES_SQL}),
l AS (SELECT user_id, count(*) AS n_liked FROM liked GROUP BY user_id),
n AS (SELECT user_id, count(*) AS n_matched FROM liked JOIN ({_USABLE_MOVIES_SQL}) USING (movie_id) GROUP BY user_id),
s AS (SELECT count(*) > 0 AS has FROM ({LOAD_FACTORS_SQL}) WHERE side = 'user' AND id = 1)
SELECT m.user_id, CAST(coalesce(l.n_liked, 0) AS INTEGER) AS n_liked,
       CAST(coalesce(n.n_matched, 0) AS INTEGER) AS n_matched,
       CASE WHEN coalesce(n.n_matched, 0) > 0 THEN 'profile'
            WHEN coalesce(l.n_liked, 0) > 0 THEN 'cold_start'
            WHEN (SELECT has FROM s) THEN 'stand_in' ELSE 'cold_start' END AS source
FROM members m LEFT JOIN l USING (user_id) LEFT JOIN n USING (user_id)
"""

GENRE_FILTERED_RECOMMENDATIONS_SQL = f"""
WITH r AS (SELECT * FROM ({RECOMMEND_FROM_FACTORS_SQL.replace("coalesce(r.result_limit, 10) AS k",
                                                          "4 * coalesce(r.result_limit, 10) AS k")})),
c AS ({IMPORTED_CATALOG_SQL}),
w AS ({RESOLVE_GENRE_FILTERS_SQL}),
f AS (SELECT r.request_id, r.rank, r.movie_id, r.score, c.title, c.genres, r.source
      FROM r JOIN c USING (movie_id) JOIN w USING (request_id)
      WHERE len(w.wanted_genres) = 0 OR len(list_intersect(c.genres, w.wanted_genres)) > 0),
o AS (SELECT f.*, row_number() OVER (PARTITION BY f.request_id ORDER BY f.rank) AS k2,
             coalesce(q.result_limit, 10) AS lim
      FROM f JOIN rec_requests q USING (request_id))
SELECT request_id, CAST(k2 AS INTEGER) AS rank, movie_id, score, title, genres, source FROM o WHERE k2 <= lim
"""


def _counts(spark, base, *names):
    return [inputs.row_count(spark, base, n) for n in names]


def load_factors(spark: SparkSession, base: str) -> DataFrame:
    return inputs.user_factors(spark, base).unionByName(inputs.movie_factors(spark, base))


def factor_parse_report(spark: SparkSession, base: str) -> DataFrame:
    return fx.factor_parse_report(inputs.factor_lines(spark, base))


def factor_info_users(spark: SparkSession, base: str) -> DataFrame:
    ids = read_table(spark, base, "rec_requests").select("user_id").filter(F.col("user_id").isNotNull()).distinct()
    return fx.factor_info(ids, inputs.user_factors(spark, base), "user_id")


def factor_info_movies(spark: SparkSession, base: str) -> DataFrame:
    ids = (read_table(spark, base, "rec_requests").select(F.explode("liked_movie_ids").alias("movie_id"))
           .filter(F.col("movie_id").isNotNull()).distinct())
    return fx.factor_info(ids, inputs.movie_factors(spark, base), "movie_id")


def model_stats(spark: SparkSession, base: str) -> DataFrame:
    return fx.model_stats(inputs.user_factors(spark, base), inputs.movie_factors(spark, base))


def export_factors(spark: SparkSession, base: str) -> DataFrame:
    """Valid vectors as list text that reloads to the same float32 values."""
    return load_factors(spark, base).select("side", "id", fx.features_text(F.col("features")).alias("features_text"))


def request_taste_profiles(spark: SparkSession, base: str) -> DataFrame:
    return rec.request_profiles(read_table(spark, base, "rec_requests"), inputs.movie_factors(spark, base))


def likes(spark, base, events=None):
    return rt.liked_movies(inputs.current_ratings(spark, base, events), inputs.catalog_ids(spark, base))


def liked_taste_profiles(spark: SparkSession, base: str) -> DataFrame:
    found = rec.liked_profiles(likes(spark, base), inputs.movie_factors(spark, base))
    return found.filter("n_matched > 0").select("user_id", "profile", "n_liked", "n_matched")


def resolve_profiles(spark: SparkSession, base: str) -> DataFrame:
    return rec.resolve_request_profiles(read_table(spark, base, "rec_requests"), inputs.user_factors(spark, base),
                                        inputs.movie_factors(spark, base))


def cold_start_recommendations(spark: SparkSession, base: str) -> DataFrame:
    requests = read_table(spark, base, "rec_requests")
    movies = inputs.movie_factors(spark, base)
    resolved = rec.resolve_request_profiles(requests, inputs.user_factors(spark, base), movies)
    cold = (resolved.filter(F.col("source") == "cold_start").join(requests, "request_id")
            .select(F.col("request_id").alias("query_id"), rec.request_k().alias("k")))
    return rec.cold_start_rows(cold, rec.cold_pool(movies)).withColumnRenamed("query_id", "request_id")


def recommend_from_factors(spark: SparkSession, base: str, overfetch: int = 1) -> DataFrame:
    n_req, n_mov = _counts(spark, base, "rec_requests", "movie_vectors")
    return rec.recommend_from_factors(read_table(spark, base, "rec_requests"), inputs.user_factors(spark, base),
                                      inputs.movie_factors(spark, base), overfetch, n_req, n_mov)


def top_k_from_factors(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    from reelrank.operators import scoring
    n_users, n_mov = _counts(spark, base, "user_vectors", "movie_vectors")
    users = inputs.user_factors(spark, base).select(
        F.col("id").alias("query_id"), F.col("features").cast("array<double>").alias("vector"), F.lit(k).alias("k"))
    items = inputs.movie_factors(spark, base).select(F.col("id").alias("movie_id"), "features")
    return scoring.top_k_dot(users, items, n_queries=n_users, n_items=n_mov).withColumnRenamed("query_id", "user_id")


def member_profile_tiers(spark: SparkSession, base: str) -> DataFrame:
    t = rec.member_tiers(read_table(spark, base, "members"), likes(spark, base),
                         inputs.movie_factors(spark, base), inputs.user_factors(spark, base))
    return t.select("user_id", F.col("n_liked").cast("int"), F.col("n_matched").cast("int"), "source")


def personalized_recommendations(spark: SparkSession, base: str, k: int = rec.DEFAULT_K,
                                 overfetch: int = rec.OVERFETCH, scorer=rec.exact_scorer,
                                 stand_in: int | None = rec.STAND_IN_USER, events: DataFrame | None = None) -> DataFrame:
    members = read_table(spark, base, "members")
    n_members, n_mov = _counts(spark, base, "members", "movie_vectors")
    return rec.personalized_recommendations(
        members, likes(spark, base, events), inputs.catalog(spark, base), us.member_genre_filter(members),
        inputs.user_factors(spark, base), inputs.movie_factors(spark, base), k=k, overfetch=overfetch,
        n_members=n_members, n_movies=n_mov, scorer=scorer, stand_in=stand_in)


def genre_filtered_recommendations(spark: SparkSession, base: str) -> DataFrame:
    requests = read_table(spark, base, "rec_requests")
    recs = recommend_from_factors(spark, base, overfetch=rec.OVERFETCH)
    wanted = us.resolve_genre_filters(requests, read_table(spark, base, "members"))
    limits = requests.select("request_id", rec.request_k().alias("_k"))
    out = rec.enrich_and_filter(recs.join(limits, "request_id"), "request_id", inputs.catalog(spark, base),
                                wanted, F.col("_k"))
    return out


PERSONALIZED_RECOMMENDATIONS_SQL = f"""
WITH liked AS ({LIKED_MOVIES_SQL}),
tiers AS ({MEMBER_PROFILE_TIERS_SQL}),
mv AS ({_ALL_MOVIES_SQL}),
um AS (SELECT m.user_id, v.features FROM liked m JOIN ({_USABLE_MOVIES_SQL}) v USING (movie_id)),
e AS (SELECT user_id, i, avg(CAST(features[i] AS DOUBLE)) AS a FROM um, range(1, 11) r(i) GROUP BY user_id, i),
prof AS (SELECT user_id, list(a ORDER BY i) AS a FROM e GROUP BY user_id),
stand AS (SELECT CAST(features AS DOUBLE[]) AS a FROM ({LOAD_FACTORS_SQL}) WHERE side = 'user' AND id = 1),
ps AS (SELECT p.user_id, mv.movie_id, {_SCORE} AS score FROM prof p, mv
       WHERE mv.movie_id NOT IN (SELECT movie_id FROM liked l WHERE l.user_id = p.user_id)),
pr AS (SELECT user_id, movie_id, score, 'profile' AS source,
              row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank FROM ps),
ss AS (SELECT mv.movie_id, {_SCORE} AS score FROM stand, mv),
sr AS (SELECT t.user_id, s.movie_id, s.score, 'stand_in' AS source, s.rank
       FROM tiers t, (SELECT *, row_number() OVER (ORDER BY score DESC, movie_id) AS rank FROM ss) s
       WHERE t.source = 'stand_in'),
cr AS (SELECT t.user_id, pool.movie_id, 4.0::DOUBLE AS score, 'fallback_shuffled' AS source,
              row_number() OVER (PARTITION BY t.user_id
                                 ORDER BY md5(concat_ws(':', '42', t.user_id, pool.movie_id)), pool.movie_id) AS rank
       FROM tiers t, ({_POOL_SQL}) pool WHERE t.source = 'cold_start'),
cand AS (SELECT * FROM pr WHERE rank <= 40 UNION ALL SELECT * FROM sr WHERE rank <= 40
         UNION ALL SELECT * FROM cr WHERE rank <= 40),
w AS (SELECT user_id, coalesce(preferences.favorite_genres, preferences.genres, CAST([] AS VARCHAR[])) AS wanted
      FROM members),
f AS (SELECT cand.*, c.title, c.genres FROM cand JOIN ({IMPORTED_CATALOG_SQL}) c USING (movie_id)
      JOIN w USING (user_id) WHERE len(w.wanted) = 0 OR len(list_intersect(c.genres, w.wanted)) > 0),
o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY rank) AS r2 FROM f)
SELECT user_id, CAST(r2 AS INTEGER) AS rank, movie_id, score, title, genres, source FROM o WHERE r2 <= 10
"""


RATE_REFRESH_CHANGES_SQL = r"""
WITH log AS (SELECT *, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS act FROM session_log
             WHERE session_id IS NOT NULL),
r AS (SELECT entry, session_id, user_id, logged_at,
             list_distinct(list_filter(coalesce(movie_ids, CAST([] AS BIGINT[])), lambda m: m IS NOT NULL)) AS ids
      FROM log WHERE act = 'refresh'),
p AS (SELECT *, lag(entry) OVER w AS old_entry, lag(logged_at) OVER w AS old_at, lag(ids) OVER w AS old_ids
      FROM r WINDOW w AS (PARTITION BY session_id ORDER BY logged_at, entry)),
v AS (SELECT p.entry, count(DISTINCT l.movie_id) AS n,
             count(DISTINCT CASE WHEN list_contains(p.old_ids, l.movie_id) THEN l.movie_id END) AS s
      FROM p JOIN log l ON l.session_id = p.session_id AND l.act = 'rate'
           AND (l.logged_at, l.entry) > (p.old_at, p.old_entry) AND (l.logged_at, l.entry) < (p.logged_at, p.entry)
      WHERE l.user_id IS NOT NULL AND l.movie_id IS NOT NULL AND NOT isnan(l.rating)
        AND l.rating BETWEEN 0.5 AND 5 AND l.rating * 2 = floor(l.rating * 2)
      GROUP BY p.entry)
SELECT p.entry, p.session_id, p.user_id, CAST(coalesce(v.n, 0) AS INTEGER) AS n_rated,
       CAST(coalesce(v.s, 0) AS INTEGER) AS n_rated_shown, CAST(len(p.ids) AS INTEGER) AS n_shown,
       CAST(len(list_filter(p.ids, lambda m: NOT list_contains(p.old_ids, m))) AS INTEGER) AS n_new
FROM p LEFT JOIN v USING (entry) WHERE p.old_entry IS NOT NULL
"""


def rate_refresh_changes(spark: SparkSession, base: str) -> DataFrame:
    """How much each refreshed list differs from the one before it, and what was rated between."""
    return sessions.refresh_changes(read_table(spark, base, "session_log"))


def backtest_recommendations(spark: SparkSession, base: str, cutoff: str = "2026-07-01T00:00:00Z") -> DataFrame:
    """Would the page, made from ratings before `cutoff`, have listed what members liked later?"""
    events = read_table(spark, base, "rating_events")
    early = F.col("rated_at") < F.lit(cutoff).cast("timestamp")
    known = inputs.catalog_ids(spark, base)
    likes = rt.liked_movies(rt.current_ratings(events.filter(early)), known)
    later = rt.liked_movies(rt.current_ratings(events.filter(~early)), known)
    members, catalog = read_table(spark, base, "members"), inputs.catalog(spark, base)
    users, movies = inputs.user_factors(spark, base), inputs.movie_factors(spark, base)
    lists = rec.personalized_recommendations(members, likes, catalog, us.member_genre_filter(members), users, movies)
    tiers = rec.member_tiers(members, likes, movies, users).filter(F.col("source").isin("profile", "stand_in"))
    return rec.backtest(tiers, lists, later.join(likes, ["user_id", "movie_id"], "left_anti"))


def approx_personalized_recommendations(spark: SparkSession, base: str, probe_fraction: float = 0.5) -> DataFrame:
    """The recommendation page with candidates from the k-means inverted-file search
    (exact scores, approximate candidate set); other rules as the exact page."""
    from reelrank.operators import approx

    def scorer(q, items, n_q, n_i):
        return approx.approx_top_k(q, items, n_q, n_i, probe_fraction)

    return personalized_recommendations(spark, base, scorer=scorer)


def personalized_recommendations_job(spark: SparkSession, base: str, out_dir: str) -> int:
    """Write every member's list to `out_dir`, replacing the previous lists.

    The table is rewritten whole, so a member whose new list is empty has no rows
    left from an earlier run. Returns the number of rows written.
    """
    personalized_recommendations(spark, base).write.mode("overwrite").parquet(out_dir)
    return spark.read.parquet(out_dir).count()


def export_factors_job(spark: SparkSession, base: str, out_dir: str) -> dict:
    """Write the valid vectors of each side as a headered `id,features` file set
    (`{out_dir}/user_factors`, `{out_dir}/movie_factors`), replacing an earlier export.
    A failed write raises."""
    from reelrank.sources import models as store

    store.export_factors(inputs.user_factors(spark, base), f"{out_dir}/user_factors")
    store.export_factors(inputs.movie_factors(spark, base), f"{out_dir}/movie_factors")
    return {side: store.read_factor_csv(spark, f"{out_dir}/{side}_factors", side).count()
            for side in ("user", "movie")}


# The page with the catalog and genre filter applied before the top-k cut.
PERSONALIZED_FILTER_FIRST_SQL = f"""
WITH liked AS ({LIKED_MOVIES_SQL}),
tiers AS ({MEMBER_PROFILE_TIERS_SQL}),
cat AS ({IMPORTED_CATALOG_SQL}),
w AS (SELECT user_id, coalesce(preferences.favorite_genres, preferences.genres, CAST([] AS VARCHAR[])) AS wanted
      FROM members),
mv AS (SELECT m.movie_id, m.b, c.genres FROM ({_ALL_MOVIES_SQL}) m JOIN cat c USING (movie_id)),
um AS (SELECT l.user_id, v.features FROM liked l JOIN ({_USABLE_MOVIES_SQL}) v USING (movie_id)),
e AS (SELECT user_id, i, avg(CAST(features[i] AS DOUBLE)) AS a FROM um, range(1, 11) r(i) GROUP BY user_id, i),
prof AS (SELECT user_id, list(a ORDER BY i) AS a FROM e GROUP BY user_id),
stand AS (SELECT CAST(features AS DOUBLE[]) AS a FROM ({LOAD_FACTORS_SQL}) WHERE side = 'user' AND id = 1),
q AS (SELECT t.user_id, t.source, CASE WHEN t.source = 'profile' THEN p.a ELSE (SELECT a FROM stand) END AS a,
             w.wanted
      FROM tiers t JOIN w USING (user_id) LEFT JOIN prof p USING (user_id)
      WHERE t.source IN ('profile', 'stand_in')),
s AS (SELECT q.user_id, q.source, mv.movie_id, {_SCORE} AS score
      FROM q, mv
      WHERE (len(q.wanted) = 0 OR len(list_intersect(mv.genres, q.wanted)) > 0)
        AND mv.movie_id NOT IN (SELECT movie_id FROM liked l WHERE l.user_id = q.user_id)),
sr AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank FROM s),
cw AS (SELECT t.user_id, pool.movie_id,
              row_number() OVER (PARTITION BY t.user_id
                                 ORDER BY md5(concat_ws(':', '42', t.user_id, pool.movie_id)), pool.movie_id) AS pos
       FROM tiers t, ({_POOL_SQL}) pool WHERE t.source = 'cold_start'),
cf AS (SELECT cw.user_id, cw.movie_id, cw.pos FROM cw JOIN cat c USING (movie_id) JOIN w USING (user_id)
       WHERE len(w.wanted) = 0 OR len(list_intersect(c.genres, w.wanted)) > 0),
cr AS (SELECT user_id, movie_id, 4.0::DOUBLE AS score, 'fallback_shuffled' AS source,
              row_number() OVER (PARTITION BY user_id ORDER BY pos) AS rank FROM cf),
all_rows AS (SELECT user_id, rank, movie_id, score, source FROM sr WHERE rank <= 10
             UNION ALL SELECT user_id, rank, movie_id, score, source FROM cr WHERE rank <= 10)
SELECT a.user_id, CAST(a.rank AS INTEGER) AS rank, a.movie_id, a.score, c.title, c.genres, a.source
FROM all_rows a JOIN cat c USING (movie_id)
"""
