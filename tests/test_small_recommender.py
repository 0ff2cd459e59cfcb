"""A hand-worked recommender: every tier, the catalog drop, the genre filter and ties."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reelrank.operators import ratings as rt
from reelrank.operators import recommend as rec
from reelrank.operators import users as us

# Made-up catalog, vectors and ratings for the test (rank-2 vectors).
ITEMS = {1: ([1.0, 0.0], ["Action"]), 2: ([0.0, 1.0], ["Comedy"]), 3: ([1.0, 1.0], ["Action", "Comedy"]),
         4: ([2.0, 0.0], ["Drama"]), 5: ([-1.0, 0.5], ["Horror"]), 6: ([3.0, 3.0], None), 7: (None, ["Drama"])}
RATINGS = [(100, 2, 3.5, 1), (100, 1, 5.0, 2), (100, 4, 3.0, 3), (101, 3, 2.0, 1), (102, 7, 4.0, 1)]


@pytest.fixture(scope="module")
def world(spark):
    catalog = spark.createDataFrame(
        [(i, f"Movie {i}", g, 2000) for i, (_, g) in ITEMS.items() if g is not None],
        "movie_id long, title string, genres array<string>, release_year int")
    movies = spark.createDataFrame([("movie", i, v, len(v)) for i, (v, _) in ITEMS.items() if v is not None],
                                   "side string, id long, features array<float>, n_dims int")
    users = spark.createDataFrame([("user", 1, [0.0, 2.0], 2)], "side string, id long, features array<float>, n_dims int")
    events = spark.createDataFrame(
        [(n, u, m, r, f"2026-01-0{t}") for n, (u, m, r, t) in enumerate(RATINGS)],
        "seq long, user_id long, movie_id long, rating double, rated_at string").withColumn(
        "rated_at", F.col("rated_at").cast("timestamp"))
    current = rt.current_ratings(events)
    likes = rt.liked_movies(current, catalog.select("movie_id"))
    return catalog, movies, users, current, likes


def _page(spark, world, k, wanted=None):
    catalog, movies, users, current, likes = world
    members = spark.createDataFrame([(u,) for u in (100, 101, 102, 103)], "user_id long")
    w = spark.createDataFrame([(u, wanted or []) for u in (100, 101, 102, 103)],
                              "user_id long, wanted_genres array<string>")
    out = rec.personalized_recommendations(members, likes, catalog, w, users, movies, k=k, rank=2)
    got = {}
    for r in out.orderBy("user_id", "rank").collect():
        got.setdefault(r.user_id, []).append((r.movie_id, r.score, r.source))
    return got


def test_tiers_and_lists(spark, world):
    got = _page(spark, world, 2)
    assert [m for m, _, _ in got[100]] == [3, 4] and got[100][0][2] == "profile"
    assert [m for m, _, _ in got[101]] == [2, 3] and got[101][0][2] == "stand_in"
    assert got[103] == got[101]
    assert all(s == 4.0 and src == "fallback_shuffled" for _, s, src in got[102])


def test_genre_filter_after_the_cut(spark, world):
    got = _page(spark, world, 2, ["Drama"])
    assert [m for m, _, _ in got[100]] == [4]
    got1 = _page(spark, world, 1, ["Drama"])
    assert 101 not in got1


def test_profile_statistics(spark, world):
    catalog, _, _, current, _ = world
    members = spark.createDataFrame([(u,) for u in (100, 101, 102, 103)], "user_id long")
    stats = {r.user_id: (r.n_ratings, r.mean_rating) for r in us.user_rating_stats(members, current).collect()}
    assert stats == {100: (3, 3.8), 101: (1, 2.0), 102: (1, 4.0), 103: (0, 0.0)}
    fav = {r.user_id: r.favorite_genre for r in us.favorite_genre(members, current, catalog).collect()}
    assert fav == {100: "Comedy", 101: "Comedy", 102: "Drama", 103: "N/A"}


def test_filter_before_the_cut(spark, world):
    catalog, movies, users, current, likes = world
    members = spark.createDataFrame([(u,) for u in (100, 101, 102, 103)], "user_id long")
    w = spark.createDataFrame([(u, ["Drama"]) for u in (100, 101, 102, 103)], "user_id long, wanted_genres array<string>")
    out = rec.personalized_recommendations(members, likes, catalog, w, users, movies, k=1, overfetch=None, rank=2)
    got = {r.user_id: (r.movie_id, r.source) for r in out.collect()}
    assert got[101] == (4, "stand_in") and got[103] == (4, "stand_in") and got[100] == (4, "profile")
    # The cold-start pool holds only movies with a vector; 4 is its one Drama movie.
    assert got[102] == (4, "fallback_shuffled")
