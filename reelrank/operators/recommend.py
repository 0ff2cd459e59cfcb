"""Recommendation operators: taste vectors, tiers, cold start and the full pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelrank.functions import numeric, vectors
from reelrank.operators import factors as fx
from reelrank.operators import scoring
from reelrank.session import materialize

DEFAULT_K = 10
OVERFETCH = 4
STAND_IN_USER = 1
COLD_POOL = 100
COLD_SCORE = 4.0
SEED = 42


def request_profiles(requests: DataFrame, movie_factors: DataFrame, rank: int = fx.MODEL_RANK) -> DataFrame:
    """Taste vector per request: mean of the usable vectors of its distinct liked ids."""
    liked = requests.select("request_id", F.explode(F.array_distinct("liked_movie_ids")).alias("movie_id")) \
        .filter(F.col("movie_id").isNotNull())
    return fx.taste_profiles(liked, movie_factors, "request_id", rank)


def resolve_request_profiles(requests: DataFrame, user_factors: DataFrame,
                             movie_factors: DataFrame, rank: int = fx.MODEL_RANK) -> DataFrame:
    """Per request: liked-movie profile, else the user's trained vector, else cold start."""
    prof = request_profiles(requests, movie_factors, rank).select("request_id", "profile")
    trained = user_factors.select(F.col("id").alias("user_id"),
                                  F.col("features").cast("array<double>").alias("_trained"))
    joined = (requests.select("request_id", "user_id").join(prof, "request_id", "left")
              .join(trained, "user_id", "left"))
    source = (F.when(F.col("profile").isNotNull(), "profile")
              .when(F.col("_trained").isNotNull(), "trained").otherwise("cold_start"))
    return joined.select("request_id", source.alias("source"),
                         F.coalesce("profile", "_trained").alias("vector"))


def cold_pool(movie_factors: DataFrame, size: int = COLD_POOL) -> Column:
    """The `size` lowest movie ids with a valid vector, as one array (a scalar subquery:
    a bounded top-n computed once and shipped to the tasks as a constant)."""
    top = movie_factors.select("id").orderBy("id").limit(size)
    return top.agg(F.sort_array(F.collect_list("id")).alias("pool")).select(
        F.coalesce("pool", F.array().cast("array<bigint>"))).scalar()


def cold_start_rows(cold: DataFrame, pool: Column, seed: int = SEED, score: float = COLD_SCORE) -> DataFrame:
    """min(k, pool size) distinct pool movies per query at a flat score.

    The order is a seeded md5 of (seed, query, movie): it varies between queries and
    repeats for the same query and seed. Pure per-row expressions, no join.
    """
    with_pool = cold.filter(F.col("k") >= 1).select("query_id", "k", pool.alias("_pool"))
    shuffled = F.array_sort(F.transform("_pool", lambda m: F.struct(
        F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("query_id").cast("string"), m.cast("string"))).alias("h"),
        m.alias("movie_id"))))
    picked = with_pool.select("query_id", F.slice(shuffled, 1, F.col("k")).alias("_p"))
    return picked.select("query_id", F.posexplode("_p").alias("_pos", "_m")).select(
        "query_id", (F.col("_pos") + 1).cast("int").alias("rank"), F.col("_m.movie_id").alias("movie_id"),
        F.lit(score).alias("score"))


def request_k(default: int = DEFAULT_K) -> Column:
    return F.coalesce(F.col("result_limit"), F.lit(default)).cast("int")


def recommend_from_factors(requests: DataFrame, user_factors: DataFrame, movie_factors: DataFrame,
                           overfetch: int = 1, n_requests: int | None = None,
                           n_movies: int | None = None, rank: int = fx.MODEL_RANK) -> DataFrame:
    """The scoring service for a table of requests.

    k = result_limit (10 when null), times `overfetch`; k < 1 gives no rows. Scored
    requests get the k best valid-vector movies except their liked ids; cold-start
    requests get shuffled pool movies at 4.0 tagged 'fallback_shuffled'.
    """
    if overfetch < 1:
        raise ValueError(f"overfetch must be at least 1, got {overfetch}")
    resolved = resolve_request_profiles(requests, user_factors, movie_factors, rank)
    # Limits beyond the range of an int ask for every movie, as its largest value does.
    k = F.greatest(F.least(request_k().cast("long") * overfetch, F.lit((1 << 31) - 1)), F.lit(0)).cast("int")
    req = requests.select("request_id", k.alias("k"),
                          F.filter("liked_movie_ids", lambda x: x.isNotNull()).alias("exclude"))
    # Scored and cold-start branches share this table: write it once.
    base = materialize(resolved.join(req, "request_id").filter(F.col("k") >= 1), "request_profiles")
    scored_q = base.filter(F.col("source") != "cold_start").select(
        F.col("request_id").alias("query_id"), "vector", "k",
        F.coalesce("exclude", F.array().cast("array<bigint>")).alias("exclude"))
    items = movie_factors.select(F.col("id").alias("movie_id"), "features")
    scored = scoring.top_k_dot(scored_q, items, n_queries=n_requests, n_items=n_movies)
    scored = scored.join(base.select(F.col("request_id").alias("query_id"), "source"), "query_id")
    cold = base.filter(F.col("source") == "cold_start").select(F.col("request_id").alias("query_id"), "k")
    cold_rows = cold_start_rows(cold, cold_pool(movie_factors)).withColumn("source", F.lit("fallback_shuffled"))
    out = scored.unionByName(cold_rows)
    return out.select(F.col("query_id").alias("request_id"), "rank", "movie_id", "score", "source")


def enrich_and_filter(recs: DataFrame, key: str, catalog: DataFrame, wanted: DataFrame | None,
                      k: Column | int, details: tuple = ("title", "genres")) -> DataFrame:
    """Drop movies the catalog lacks, keep those sharing a genre with the key's
    filter (none or an empty one keeps all), then keep the first k in rank order."""
    kept = recs.join(catalog.select("movie_id", *details), "movie_id", "inner")
    limit = F.lit(k) if isinstance(k, int) else k
    if wanted is not None:
        w = F.coalesce(F.col("wanted_genres"), F.array().cast("array<string>"))
        kept = kept.join(wanted, key, "left").filter((F.size(w) == 0) | F.arrays_overlap("genres", w))
    order = Window.partitionBy(key).orderBy("rank")
    ranked = kept.withColumn("_r", F.row_number().over(order))
    return ranked.filter(F.col("_r") <= limit).select(
        key, F.col("_r").cast("int").alias("rank"), "movie_id", "score", *details, "source")


def liked_profiles(likes: DataFrame, movie_factors: DataFrame, rank: int = fx.MODEL_RANK, *more: Column) -> DataFrame:
    """Per user: n_liked, n_matched (likes with a usable vector) and the mean of those vectors,
    from one pass over the likes; `more` are further aggregates."""
    vecs = fx.usable(movie_factors, rank).select(F.col("id").alias("movie_id"), "features")
    return likes.select("user_id", "movie_id").join(vecs, "movie_id", "left").groupBy("user_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_liked"),
        F.count("features").cast("int").alias("n_matched"),
        vectors.mean_vector(F.col("features"), rank).alias("profile"), *more)


def member_tiers(members: DataFrame, likes: DataFrame, movie_factors: DataFrame,
                 user_factors: DataFrame, stand_in: int | None = STAND_IN_USER,
                 rank: int = fx.MODEL_RANK) -> DataFrame:
    """Per member: n_liked, n_matched, source, the taste vector and the liked ids.

    'profile' when some like has a usable vector; 'cold_start' when likes exist but
    none has one; with no likes, 'stand_in' when the stand-in user has a valid
    vector, else 'cold_start'. With `stand_in=None` a member without likes is 'trained'
    when the model has a valid vector of their own, else 'cold_start'. Counts, the mean
    vector and the exclusion list come from one aggregation over likes left-joined to
    usable vectors (likes are unique per user and movie, so no de-duplication is needed).
    """
    per_user = liked_profiles(likes, movie_factors, rank, F.collect_list("movie_id").alias("exclude"))
    t = members.select("user_id").join(per_user, "user_id", "left")
    if stand_in is None:
        t = t.join(user_factors.select(F.col("id").alias("user_id"), F.col("features").cast("array<double>").alias("own")), "user_id", "left")
    else:
        t = t.withColumn("own", F.lit(None).cast("array<double>"))
    has_stand_in = user_factors.filter(F.col("id") == stand_in).select(
        (F.count(F.lit(1)) > 0).alias("h")).scalar()
    t = t.select("user_id", F.coalesce("n_liked", F.lit(0)).alias("n_liked"),
                 F.coalesce("n_matched", F.lit(0)).alias("n_matched"), "exclude", "own",
                 F.coalesce("profile", F.when(F.col("n_liked").isNull(), F.col("own"))).alias("profile"))
    source = (F.when(F.col("n_matched") > 0, "profile")
              .when(F.col("n_liked") > 0, "cold_start")
              .when(F.col("own").isNotNull(), "trained")
              .when(has_stand_in, "stand_in").otherwise("cold_start"))
    return t.withColumn("source", source).drop("own")


def _member_candidates(tiers: DataFrame, user_factors: DataFrame, movie_factors: DataFrame, fetch: int,
                       stand_in: int | None, n_members: int | None, n_movies: int | None, scorer) -> DataFrame:
    """Over-fetched, ranked candidates per member from the tiers."""
    items = movie_factors.select(F.col("id").alias("movie_id"), "features")
    prof_q = tiers.filter(F.col("source").isin("profile", "trained")).select(
        F.col("user_id").alias("query_id"), F.col("profile").alias("vector"), F.lit(fetch).alias("k"),
        F.coalesce("exclude", F.array().cast("array<bigint>")).alias("exclude"))
    prof_rows = scorer(prof_q, items, n_members, n_movies)
    if stand_in is None:
        prof_rows = prof_rows.join(tiers.select(F.col("user_id").alias("query_id"), "source"), "query_id")
    else:
        prof_rows = prof_rows.withColumn("source", F.lit("profile"))

    # The stand-in user's list is the same for every member without likes: score it
    # once and hand it to those members as a bounded (fetch-row) constant array. One
    # vector against every movie is a projection plus a top-n, all in the JVM.
    stand_vec = user_factors.filter(F.col("id") == stand_in).select(
        F.col("features").cast("array<double>")).limit(1).scalar()
    stand_scores = items.select("movie_id", stand_vec.alias("_sv"), "features").select(
        "movie_id", numeric.round_half_up(vectors.dot(F.col("_sv"), F.col("features")), 4).alias("score"))
    stand_top = stand_scores.filter(F.col("score").isNotNull()).orderBy(
        F.col("score").desc(), "movie_id").limit(fetch)
    stand_list = stand_top.agg(F.collect_list(F.struct("score", "movie_id")).alias("l")).select(
        F.transform(F.array_sort(F.transform("l", lambda x: F.struct(
            (-x["score"]).alias("neg"), x["movie_id"].alias("movie_id")))),
            lambda x, i: F.struct((i + 1).alias("rank"), x["movie_id"].alias("movie_id"),
                                  (-x["neg"]).alias("score")))).scalar()
    stand_rows = (tiers.filter(F.col("source") == "stand_in")
                  .select(F.col("user_id").alias("query_id"), stand_list.alias("_l"))
                  .select("query_id", F.explode("_l").alias("_s"))
                  .select("query_id", F.col("_s.rank").cast("int").alias("rank"), "_s.movie_id", "_s.score")
                  .withColumn("source", F.lit("stand_in")))

    cold = tiers.filter(F.col("source") == "cold_start").select(
        F.col("user_id").alias("query_id"), F.lit(fetch).alias("k"))
    cold_rows = cold_start_rows(cold, cold_pool(movie_factors)).withColumn("source", F.lit("fallback_shuffled"))
    return prof_rows.unionByName(stand_rows).unionByName(cold_rows).withColumnRenamed("query_id", "user_id")


def exact_scorer(q: DataFrame, items: DataFrame, n_q, n_i) -> DataFrame:
    return scoring.top_k_dot(q, items, n_queries=n_q, n_items=n_i)


def personalized_recommendations(members: DataFrame, likes: DataFrame, catalog: DataFrame,
                                 wanted: DataFrame, user_factors: DataFrame, movie_factors: DataFrame,
                                 k: int = DEFAULT_K, overfetch: int | None = OVERFETCH,
                                 stand_in: int | None = STAND_IN_USER, n_members: int | None = None,
                                 n_movies: int | None = None, scorer=exact_scorer,
                                 rank: int = fx.MODEL_RANK) -> DataFrame:
    """The recommendation page for every member: likes -> taste vector (or stand-in
    user, or cold start) -> k * overfetch candidates -> catalog -> genre filter -> k.

    The filter runs after the over-fetch cut, so short or empty lists are expected.
    With `overfetch=None` the catalog and genre filter run before the cut instead:
    each member gets the k best movies among those that pass it. With `stand_in=None`
    members without likes are scored with their own trained vector ('trained').
    """
    if overfetch is None:
        if k < 1:
            raise ValueError(f"k must be at least 1, got {k}")
        tiers = materialize(member_tiers(members, likes, movie_factors, user_factors, stand_in, rank),
                            "member_tiers")
        return _filter_first_page(tiers, catalog, wanted, user_factors, movie_factors, k, stand_in,
                                  n_members, n_movies)
    if k < 1 or overfetch < 1:
        raise ValueError(f"k and overfetch must be at least 1, got k={k}, overfetch={overfetch}")
    # The tiers feed three branches; writing them once (below the shared checkpoint
    # folder) keeps the rating aggregation from being recomputed per branch.
    tiers = materialize(member_tiers(members, likes, movie_factors, user_factors, stand_in, rank), "member_tiers")
    cands = _member_candidates(tiers, user_factors, movie_factors, k * overfetch, stand_in,
                               n_members, n_movies, scorer)
    return enrich_and_filter(cands, "user_id", catalog, wanted, k)


def backtest(tiers: DataFrame, lists: DataFrame, later_likes: DataFrame) -> DataFrame:
    """Per member of `tiers`: list length, later likes, those on the list and the best rank among them."""
    both = lists.select("user_id", "movie_id", "rank").join(
        later_likes.select("user_id", "movie_id", F.lit(1).alias("_liked")), ["user_id", "movie_id"], "full")
    hit = F.col("rank").isNotNull() & F.col("_liked").isNotNull()
    counts = both.groupBy("user_id").agg(
        F.count("rank").alias("n_listed"), F.count("_liked").alias("n_later_likes"),
        F.count_if(hit).alias("n_hits"), F.min(F.when(hit, F.col("rank"))).alias("first_hit_rank"))
    numbers = [F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ("n_listed", "n_later_likes", "n_hits")]
    return tiers.select("user_id", "source").join(counts, "user_id", "left").select(
        "user_id", "source", *numbers, "first_hit_rank")


def _filter_first_page(tiers: DataFrame, catalog: DataFrame, wanted: DataFrame, user_factors: DataFrame,
                       movie_factors: DataFrame, k: int, stand_in: int | None, n_members: int | None,
                       n_movies: int | None) -> DataFrame:
    """The page with the catalog and genre filter applied before the top-k cut.

    Scored members (own profile or stand-in vector) are ranked by the block scorer
    over catalog movies only, with each member's genre filter as a mask; stand-in
    members are scored one by one because their filters differ. Cold-start members
    walk the whole shuffled pool and keep the first k movies that pass.
    """
    cat = catalog.select("movie_id", "title", "genres")
    items = movie_factors.select(F.col("id").alias("movie_id"), "features").join(
        cat.select("movie_id", "genres"), "movie_id")
    empty_ids = F.array().cast("array<bigint>")
    empty_genres = F.array().cast("array<string>")
    w = wanted.select("user_id", F.coalesce("wanted_genres", empty_genres).alias("wanted"))
    stand_vec = user_factors.filter(F.col("id") == stand_in).select(
        F.col("features").cast("array<double>")).limit(1).scalar()
    scored_tiers = tiers.filter(F.col("source").isin("profile", "trained", "stand_in")).join(w, "user_id", "left")
    q = scored_tiers.select(
        F.col("user_id").alias("query_id"),
        F.when(F.col("source") == "stand_in", stand_vec).otherwise(F.col("profile")).alias("vector"),
        F.lit(k).alias("k"),
        F.when(F.col("source") == "profile", F.coalesce("exclude", empty_ids)).otherwise(empty_ids).alias("exclude"),
        F.coalesce("wanted", empty_genres).alias("wanted"))
    top = scoring.top_k_dot(q, items, n_queries=n_members, n_items=n_movies)
    scored = top.join(tiers.select(F.col("user_id").alias("query_id"), "source"), "query_id").select(
        F.col("query_id").alias("user_id"), "rank", "movie_id", "score", "source")

    cold = tiers.filter(F.col("source") == "cold_start").select(
        F.col("user_id").alias("query_id"), F.lit(COLD_POOL).alias("k"))
    walk = cold_start_rows(cold, cold_pool(movie_factors)).withColumnRenamed("query_id", "user_id")
    passing = (walk.join(cat.select("movie_id", "genres"), "movie_id").join(w, "user_id", "left")
               .filter((F.size(F.coalesce("wanted", empty_genres)) == 0) | F.arrays_overlap("genres", "wanted")))
    order = Window.partitionBy("user_id").orderBy("rank")
    cold_rows = (passing.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") <= k)
                 .select("user_id", F.col("_r").cast("int").alias("rank"), "movie_id", "score",
                         F.lit("fallback_shuffled").alias("source")))
    return scored.unionByName(cold_rows).join(cat, "movie_id").select(
        "user_id", "rank", "movie_id", "score", "title", "genres", "source")
