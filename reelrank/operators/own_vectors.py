"""Recommendations from each member's own vector, and lists that vary."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.operators import factors as fx
from reelrank.operators import scoring
from reelrank.operators.recommend import COLD_SCORE, DEFAULT_K, OVERFETCH, enrich_and_filter
from reelrank.session import materialize

#: Weight of the penalty on a fitted vector's length, per rating; the trainer's default.
REGULARISATION = 0.2
#: Weights of a movie's score and of its likeness to the movies already on the list.
SCORE_WEIGHT, LIKENESS_WEIGHT = 0.7, 0.3
_MEMBERS = 4_096  # lists varied by one task at a time


def fit_vectors(ratings: DataFrame, movie_factors: DataFrame, reg: float = REGULARISATION, rank: int = fx.MODEL_RANK) -> DataFrame:
    """(user_id, vector): the vector that best explains a user's ratings with the movies' vectors as they are.

    It minimises the sum of (rating - u.m)^2 plus reg * n * |u|^2 over the user's n ratings of
    movies with a usable vector; users without one are left out. The sums of the normal
    equations are built-in aggregates, so a user with many ratings is summed up where the
    ratings lie; what is solved for a user is one rank x rank system.
    """
    movies = fx.usable(movie_factors, rank).select(F.col("id").alias("movie_id"), F.col("features").cast("array<double>").alias("m"))
    m = F.col("m")
    products = [F.sum(m[i] * m[j]) for i in range(rank) for j in range(i + 1)] + [F.sum(m[i] * F.col("rating")) for i in range(rank)]
    sums = ratings.join(movies, "movie_id").groupBy("user_id").agg(F.array(*products).alias("sums"), F.count(F.lit(1)).alias("n"))
    width, (rows, columns) = len(products), np.tril_indices(rank)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            flat = np.stack(batch["sums"].to_numpy()) if len(batch) else np.zeros((0, width))
            system = np.zeros((len(batch), rank, rank))
            system[:, rows, columns] = system[:, columns, rows] = flat[:, :len(rows)]
            system += reg * batch["n"].to_numpy()[:, None, None] * np.eye(rank)
            yield pd.DataFrame({"user_id": batch["user_id"], "vector": list(np.linalg.solve(system, flat[:, len(rows):, None])[:, :, 0])})

    return sums.mapInPandas(solve, "user_id long, vector array<double>")


def own_vector_recommendations(members: DataFrame, current: DataFrame, likes: DataFrame, catalog: DataFrame, wanted: DataFrame,
                               user_factors: DataFrame, movie_factors: DataFrame, chart: Column, k: int = DEFAULT_K,
                               overfetch: int = OVERFETCH, n_members: int | None = None, n_movies: int | None = None) -> DataFrame:
    """The recommendation page with a vector for each member: trained, else fitted to their ratings.

    Members without either walk the `chart` (movie ids, best first) past what they like, each
    movie at a flat score. Catalog check, genre filter and cut follow as on the usual page.
    """
    if k < 1 or overfetch < 1:
        raise ValueError(f"k and overfetch must be at least 1, got k={k}, overfetch={overfetch}")
    trained = fx.usable(user_factors).select(F.col("id").alias("user_id"), F.col("features").cast("array<double>").alias("vector"))
    unseen = members.select("user_id").join(trained, "user_id", "left_anti")
    vectors = trained.withColumn("source", F.lit("trained")).unionByName(
        fit_vectors(current.join(unseen, "user_id", "left_semi"), movie_factors).withColumn("source", F.lit("fitted")))
    liked = likes.groupBy("user_id").agg(F.collect_list("movie_id").alias("exclude"))
    page = materialize(members.select("user_id").join(vectors, "user_id", "left").join(liked, "user_id", "left").select(
        "user_id", "vector", F.coalesce("source", F.lit("popular")).alias("source"),
        F.coalesce("exclude", F.array().cast("array<bigint>")).alias("exclude")), "own_vectors")
    queries = page.filter("vector IS NOT NULL").select(F.col("user_id").alias("query_id"), "vector", "exclude", F.lit(k * overfetch).alias("k"))
    items = movie_factors.select(F.col("id").alias("movie_id"), "features")
    scored = (scoring.top_k_dot(queries, items, n_queries=n_members, n_items=n_movies).withColumnRenamed("query_id", "user_id")
              .join(page.select("user_id", "source"), "user_id"))
    popular = page.filter("vector IS NULL").withColumn("chart", chart).select("user_id", "source", F.posexplode(F.slice(
        F.filter("chart", lambda movie: ~F.array_contains("exclude", movie)), 1, k * overfetch)).alias("place", "movie_id"))
    popular = popular.select("user_id", (F.col("place") + 1).alias("rank"), "movie_id", F.lit(COLD_SCORE).alias("score"), "source")
    return enrich_and_filter(scored.unionByName(popular), "user_id", catalog, wanted, k)


def vary_lists(candidates: DataFrame, movie_factors: DataFrame, n_members: int, k: int = DEFAULT_K) -> DataFrame:
    """Up to k of each user's `candidates` (user_id, rank, movie_id, score, title, source), picked one by one.

    Each pick has the greatest 0.7 * score - 0.3 * likeness (to 6 decimals; ties: the earlier
    candidate), where `likeness` is the greatest cosine with a movie already picked, and 0 at first.
    """
    def pick(rows: pd.DataFrame) -> pd.DataFrame:
        _, user = np.unique(rows["user_id"], return_inverse=True)
        place = rows["rank"].to_numpy() - 1
        shape = (user.max() + 1, place.max() + 1)
        row, score = np.zeros(shape, np.int64), np.full(shape, -np.inf)
        row[user, place], score[user, place] = np.arange(len(rows)), rows["score"]
        vectors = scoring.padded_matrix(rows["features"])
        length = np.sqrt((vectors ** 2).sum(axis=1))
        likeness, everyone, picked = np.zeros(shape), np.arange(shape[0]), []
        for rank in range(1, min(k, shape[1]) + 1):
            value = np.floor((SCORE_WEIGHT * score - LIKENESS_WEIGHT * likeness) * 1e6 + 0.5) / 1e6
            best = value.argmax(axis=1)
            more = score[everyone, best] > -np.inf
            chosen = row[everyone, best]
            picked.append(rows.iloc[chosen[more]].assign(rank=np.int32(rank), likeness=likeness[everyone, best][more]))
            score[everyone, best] = -np.inf
            lengths = length[row] * length[chosen][:, None]
            cosine = (vectors[row] * vectors[chosen][:, None]).sum(axis=2) / np.where(lengths > 0, lengths, np.inf)
            likeness = cosine if rank == 1 else np.maximum(likeness, cosine)
        return pd.concat(picked)[["user_id", "rank", "movie_id", "score", "likeness", "title", "source"]]

    vectors = movie_factors.select(F.col("id").alias("movie_id"), "features")
    tasks = max(1, -(-n_members // _MEMBERS))
    return (candidates.join(vectors, "movie_id").groupBy(F.pmod(F.xxhash64("user_id"), F.lit(tasks))).applyInPandas(
        pick, "user_id long, rank int, movie_id long, score double, likeness double, title string, source string"))
