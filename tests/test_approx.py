"""The approximate recommendation page keeps the exact page's rules and >= 90 % of its rows."""

from __future__ import annotations

import numpy as np

from reelrank.plans import ratings, recommend


def test_approx_bounds(spark, medium):
    exact = recommend.personalized_recommendations(spark, medium).toPandas()
    approx = recommend.approx_personalized_recommendations(spark, medium).toPandas()
    scored = ["profile", "stand_in"]
    e = exact[exact.source.isin(scored)]
    a = approx[approx.source.isin(scored)]
    hit = set(zip(e.user_id, e.movie_id)) & set(zip(a.user_id, a.movie_id))
    assert len(hit) >= 0.9 * len(e)
    # Every returned score is the exact rounded dot product.
    both = e.merge(a, on=["user_id", "movie_id"], suffixes=("_e", "_a"))
    assert (both.score_e == both.score_a).all()
    # Non-increasing scores, at most k rows, ranks 1..n.
    for _, g in approx.groupby("user_id"):
        g = g.sort_values("rank")
        assert list(g["rank"]) == list(range(1, len(g) + 1)) and len(g) <= 10
        assert np.all(np.diff(g.score.values) <= 0)
    liked = ratings.liked_movies(spark, medium).toPandas()
    assert not set(zip(liked.user_id, liked.movie_id)) & set(zip(a.user_id, a.movie_id))


def test_no_movie_vectors_gives_no_candidates(spark):
    from reelrank.operators import approx

    q = spark.createDataFrame([(1, [1.0, 2.0], 5)], "query_id long, vector array<double>, k int")
    items = spark.createDataFrame([], "movie_id long, features array<float>")
    assert approx.approx_top_k(q, items, n_queries=1, n_items=0).count() == 0


def test_index_of_a_large_catalog_has_a_bounded_fit(spark):
    from reelrank.operators import approx

    # Vectors made up for the test.
    rng = np.random.default_rng(5)
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(400, 10)))]
    items = spark.createDataFrame(rows, "movie_id long, features array<float>")
    indexed, centers, radii, sizes = approx.build_index(items, n_items=1_000_000)
    assert len(centers) <= 256
    indexed, centers, radii, sizes = approx.build_index(items, n_items=400, max_clusters=8, fit_rows=100)
    assert len(centers) == 8 and sizes.sum() == 400
    assert {r.movie_id for r in indexed.collect()} == set(range(400))
