"""Discovery jobs against SQL and plain loops over the same tables."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

from compare import assert_same
from pyspark.sql import functions as F
from reelrank.operators import own_vectors, popular, search
from reelrank.plans import inputs, recommend
from reelrank.plans.ratings import LIKED_MOVIES_SQL


def least_edits(term, title):
    column = list(range(len(term) + 1))
    best = column[-1]
    for letter in title:
        above, column[0] = column[0], 0
        for i, own in enumerate(term, 1):
            above, column[i] = column[i], min(column[i] + 1, column[i - 1] + 1, above + (own != letter))
        best = min(best, column[-1])
    return best


def test_search_of_random_terms(spark):
    rng = random.Random(1)
    titles = ["".join(rng.choices("abcd é", k=rng.randint(0, 30))) for _ in range(150)] + ["x" * 700 + "abcdabcd"]
    terms = ["".join(rng.choices("abcdé", k=rng.randint(6, 14))) for _ in range(60)] + ["abcdabcd"]
    catalog = spark.createDataFrame(list(enumerate(titles)), "movie_id long, title string")
    got = {(r.term, r.movie_id, r.edits) for r in search.search_with_typos(
        catalog, spark.createDataFrame([(t,) for t in terms], "term string")).collect()}
    assert got == {(t, i, e) for t in terms for i, title in enumerate(titles) if (e := least_edits(t, title)) <= 2}
    with pytest.raises(Exception, match="needs 6 letters"):
        search.search_with_typos(catalog, spark.createDataFrame([("short",)], "term string")).collect()


def test_letter_index_of_titles_is_never_copied_to_every_task(spark, monkeypatch):
    catalog = spark.createDataFrame([(m, f"Lantern {m}") for m in range(20)], "movie_id long, title string")
    terms = spark.createDataFrame([("latnern" + "x" * (n % 7 > 0) * n,) for n in range(300)], "term string")
    for copied in (100_000, 0):
        monkeypatch.setattr(search, "_COPIED_PARTS", copied, raising=False)
        found = search.search_with_typos(catalog, terms)
        assert {(r.term, r.movie_id, r.edits) for r in found.collect()} >= {("latnern", m, 2) for m in range(20)}
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert not re.search(r"BroadcastHashJoin \[letters#\d+\], \[letters#\d+\], Inner, BuildLeft", plan)


def test_charts_merge_from_daily_tables(spark, medium):
    from reelrank.sources.tables import read_table

    events, ids = read_table(spark, medium, "rating_events"), inputs.catalog_ids(spark, medium)
    early = F.col("rated_at") < "2026-03-01"
    parts = popular.daily_likes(events.filter(early), ids).unionByName(popular.daily_likes(events.filter(~early), ids))
    whole = popular.popularity_charts(popular.daily_likes(events, ids)).toPandas()
    assert_same(popular.popularity_charts(parts).toPandas(), whole)
    assert_same(popular.latest_chart(parts).toPandas(), whole[whole["day"] == whole["day"].max()])


def test_members_without_any_vector_walk_the_chart(spark):
    ids = list(range(1, 61))
    members = spark.createDataFrame([(1, ["a"]), (2, [])], "user_id long, wanted_genres array<string>")
    current = spark.createDataFrame([(1, 2, 5.0), (1, 3, 1.0)], "user_id long, movie_id long, rating double")
    catalog = spark.createDataFrame([(m, f"t{m}", ["a" if m % 3 else "b"]) for m in ids], "movie_id long, title string, genres array<string>")
    factors = spark.createDataFrame([], "id long, features array<float>, n_dims int")
    got = own_vectors.own_vector_recommendations(
        members, current, current.filter("rating > 3"), catalog, members, factors, factors, F.lit(ids[::-1]).cast("array<long>"),
        n_members=2, n_movies=0).orderBy("user_id", "rank").collect()
    assert [r.movie_id for r in got if r.user_id == 1] == [m for m in ids[::-1] if m % 3 and m != 2][:10]
    assert [r.movie_id for r in got if r.user_id == 2] == ids[::-1][:10]
    assert {(r.score, r.source) for r in got} == {(4.0, "popular")}


def test_members_without_likes_use_their_own_trained_vector(spark, medium):
    usual = recommend.personalized_recommendations(spark, medium).toPandas()
    for overfetch in (4, None):
        own = recommend.personalized_recommendations(spark, medium, overfetch=overfetch, stand_in=None).toPandas()
        assert set(own["source"]) <= {"profile", "trained", "fallback_shuffled"}
        trained = set(own.loc[own["source"] == "trained", "user_id"])
        assert trained and trained <= {r.id for r in inputs.user_factors(spark, medium).select("id").collect()}
        liking = {r.user_id for r in recommend.likes(spark, medium).select("user_id").distinct().collect()}
        assert not trained & liking
    assert_same(usual[usual["source"] == "profile"], recommend.personalized_recommendations(
        spark, medium, stand_in=None).filter("source = 'profile'").toPandas())
