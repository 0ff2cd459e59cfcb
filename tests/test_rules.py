"""Hand-worked cases for the rules that are easy to get subtly wrong."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from reelrank.functions import numeric, text, vectors
from reelrank.functions import ratings as rules
from reelrank.operators import catalog as cat
from reelrank.operators import users as us

TITLES = [
    ("Red Gear (1995)", "Red Gear", 1995),
    ("Anvil, The (Alt Name) (2001)", "Anvil, The (Alt Name)", 2001),
    ("Two Years (1984) (1956)", "Two Years (1984)", 1956),
    ("Wide   (1999)", "Wide", 1999),
    ("No Year", "No Year", None),
    ("Trailing (1999) ", "Trailing (1999)", None),
    ("Trailing (1999)\n", "Trailing (1999)", None),
    ("Series (2007-2013)", "Series (2007-2013)", None),
    ("Tight(1999)", "Tight(1999)", None),
    ("(1999)", "(1999)", None),
    ("  Leading (2000)", "Leading", 2000),
]


def test_title_year(spark):
    df = spark.createDataFrame([(t,) for t, _, _ in TITLES], "t string")
    got = df.select(text.display_title(F.col("t")).alias("a"), text.release_year(F.col("t")).alias("b")).collect()
    assert [(r.a, r.b) for r in got] == [(a, b) for _, a, b in TITLES]


def test_genre_list(spark):
    df = spark.createDataFrame([("A||B|",), ("(no genres listed)",), (None,), ("",), (" Comedy|drama",)], "g string")
    got = [r.l for r in df.select(text.genre_list(F.col("g")).alias("l")).collect()]
    assert got == [["A", "", "B", ""], [], [], [""], [" Comedy", "drama"]]


def test_rating_rules(spark):
    values = [None, float("nan"), -0.5, 0.0, 0.25, 0.5, 3.7, 5.0, 5.5]
    df = spark.createDataFrame([(1, 2, v) for v in values], "u long, m long, r double")
    got = df.select(rules.usable_training_rating(F.col("u"), F.col("m"), F.col("r")).alias("keep"),
                    rules.is_valid_event(F.col("u"), F.col("m"), F.col("r")).alias("ok")).collect()
    assert [r.keep for r in got] == [False, False, False, True, True, True, True, True, False]
    assert [r.ok for r in got] == [False, False, False, False, False, True, False, True, False]


def test_vector_text(spark):
    # Made-up factor lines covering every accepted and rejected form.
    lines = ['[0.1, 2e-1]', ' "[1, -2.5,]" ', "'(.5, 3)'", '(1,)', '(1)', '[]', '[1,null]', '[NaN]', None,
             '[1, 2', '[1,,2]']
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "id long, features string")
    c = vectors.clean_vector_text(F.col("features"))
    got = df.select(vectors.vector_text_is_valid(c).alias("ok"),
                    F.when(vectors.vector_text_is_valid(c), vectors.parse_vector_text(c)).alias("v")).collect()
    assert [r.ok for r in got] == [True, True, True, True, False, True, False, False, False, False, False]
    assert got[0].v == pytest.approx([0.1, 0.2])
    assert got[1].v == [1.0, -2.5] and got[2].v == [0.5, 3.0] and got[5].v == []


def test_dot_common_prefix(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0], [4.0, 5.0]), ([], [1.0])], "a array<double>, b array<double>")
    assert [r.d for r in df.select(vectors.dot(F.col("a"), F.col("b")).alias("d")).collect()] == [14.0, 0.0]


def test_exact_one_decimal(spark):
    df = spark.createDataFrame([(87.0, 20.0), (7.0, 2.0), (1.0, 3.0), (0.25, 1.0), (4.45, 1.0)], "s double, n double")
    got = [r.m for r in df.select(numeric.round_half_up_exact_1(F.col("s") / F.col("n")).alias("m")).collect()]
    assert got == [4.3, 3.5, 0.3, 0.3, 4.5]


def test_browse_and_count(spark):
    rows = [(i, f"M{i}", ["A"], 2000) for i in range(1, 42)]
    catalog = spark.createDataFrame(rows, "movie_id long, title string, genres array<string>, release_year int")
    page = cat.browse_catalog(catalog, page=3, limit=20).collect()
    assert [(r.position, r.movie_id) for r in page] == [(1, 41)]
    c = cat.catalog_page_count(catalog, None, 20).first()
    assert (c.total, c.total_pages) == (41, 3)
    with pytest.raises(ValueError):
        cat.browse_catalog(catalog, page=0)


def test_signup_chain(spark):
    members = spark.createDataFrame([(1, "taken", "t@x")], "user_id long, username string, email string")
    # Made-up sign-up attempts forming a chain of conflicts.
    attempts = spark.createDataFrame(
        [(1, "u1", "e1"), (2, "u1", "e2"), (3, "u2", "e2"), (4, " u3 ", "E3"), (5, "u4", "e3"), (6, "taken", "z"),
         (7, "", "q"), (8, None, "r")],
        "seq long, username string, email string").withColumn("preferences", F.lit(None).cast(
            "struct<genres:array<string>,favorite_genres:array<string>>")).withColumn(
        "requested_at", F.current_timestamp())
    got = {r.seq: (r.username, r.email, r.accepted) for r in us.register_users(members, attempts).collect()}
    assert got[1][2] and not got[2][2] and got[3][2]
    assert got[4] == ("u3", "e3", True) and not got[5][2] and not got[6][2] and not got[7][2] and not got[8][2]


def test_preference_merge(spark):
    members = spark.createDataFrame(
        [(1, (["A"], ["B"]))], "user_id long, preferences struct<genres:array<string>,favorite_genres:array<string>>")
    patches = spark.createDataFrame(
        [(1, 1, None, [], "2026-01-01 00:00:00"), (2, 9, ["X"], None, "2026-01-01 00:00:00")],
        "seq long, user_id long, genres array<string>, favorite_genres array<string>, patched_at string"
    ).withColumn("patched_at", F.col("patched_at").cast("timestamp"))
    merged, rejected = us.merge_preferences(members, patches)
    r = merged.first()
    assert (r.genres, r.favorite_genres) == (["A"], [])
    assert [x.user_id for x in rejected.collect()] == [9]


def test_upsert_last_write_wins(spark):
    from reelrank.operators.ratings import current_ratings

    # Made-up feed: one pair arriving as 4.0 at t2, 2.0 at t1, 3.7 (invalid) at t3, plus a replay.
    ev = spark.createDataFrame(
        [(1, 7, 9, 4.0, "2026-01-02"), (2, 7, 9, 2.0, "2026-01-01"), (3, 7, 9, 3.7, "2026-01-03"),
         (1, 7, 9, 4.0, "2026-01-02")],
        "seq long, user_id long, movie_id long, rating double, rated_at string").withColumn(
        "rated_at", F.col("rated_at").cast("timestamp"))
    rows = current_ratings(ev).collect()
    assert len(rows) == 1 and rows[0].rating == 4.0 and rows[0].seq == 1


def test_sample_is_partition_independent(spark, small):
    from reelrank.plans import ratings

    a = ratings.sample_ratings(spark, small, 0.3)
    base = ratings.identified_clean_ratings(spark, small)
    from reelrank.operators.ratings import sample_ratings
    b = sample_ratings(base.repartition(7), 0.3, 42, identity=["user_id", "movie_id", "rating", "ts"]).select(
        "user_id", "movie_id", "rating")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    n = base.count()
    assert abs(a.count() - 0.3 * n) <= 4 * math.sqrt(n * 0.3 * 0.7) + 1


def test_vector_text_line_break_inside_quotes(spark):
    # Made-up factor line: quoted list text with a line break after the opening quote.
    df = spark.createDataFrame([(1, '"\n[1, 2]"')], "id long, features string")
    c = vectors.clean_vector_text(F.col("features"))
    r = df.select(vectors.vector_text_is_valid(c).alias("ok"), vectors.parse_vector_text(c).alias("v")).first()
    assert r.ok and r.v == [1.0, 2.0]


def test_parse_report_always_has_invalid_row(spark):
    from reelrank.operators import factors as fx

    raw = spark.createDataFrame([(1, "[1, 2]")], "id long, features string")
    rep = {(r.side, r.n_dims): r.n_lines for r in fx.factor_parse_report(fx.parse_factor_lines(raw, "user")).collect()}
    assert rep == {("user", 2): 1, ("user", -1): 0, ("movie", -1): 0}


def test_rounding_passes_huge_values(spark):
    df = spark.createDataFrame([(1.23456,), (float("inf"),), (1e300,), (-0.00005,)], "x double")
    got = [r.r for r in df.select(numeric.round_half_up(F.col("x"), 4).alias("r")).collect()]
    assert got == [1.2346, float("inf"), 1e300, 0.0]


def test_long_and_truncated_vector_lines(spark):
    numbers = ", ".join(["1234567"] * 20)
    rows = [("[" + ", ".join(["0.5"] * 5000) + "]", True), ("[" + numbers, False), ("[" + numbers + ", ", False),
            ("(1)", False), ("(1,)", True), ("[1,,2]", False), ("[,]", False), ("[]", True), ("[", False), ("[1)", False)]
    df = spark.createDataFrame(rows, "s string, want boolean")
    got = df.select("want", vectors.vector_text_is_valid(F.col("s")).alias("ok")).collect()
    assert [r.ok for r in got] == [r.want for r in got]


def test_favourite_genre_of_movies_rated_at_one_instant(spark):
    from reelrank.operators.users import favorite_genre

    members = spark.createDataFrame([(1,)], "user_id long")
    current = spark.sql("SELECT 1L AS user_id, id AS movie_id, timestamp'2026-01-01' AS rated_at FROM range(1, 3)")
    catalog = spark.createDataFrame([(1, ["k", "g", "l"]), (2, ["l", "g", "k"])], "movie_id long, genres array<string>")
    assert favorite_genre(members, current, catalog).first().favorite_genre == "l"


def test_huge_limits_ask_for_every_movie(spark):
    from reelrank.operators.recommend import recommend_from_factors

    rows = [(1, 7, None, (1 << 31) - 1), (2, 7, None, -(1 << 31)), (3, 7, None, 1)]
    requests = spark.createDataFrame(rows, "request_id long, user_id long, liked_movie_ids array<long>, result_limit int")
    factors = spark.createDataFrame([(i, [float(i)] * 10, 10) for i in range(5, 9)], "id long, features array<float>, n_dims int")
    got = recommend_from_factors(requests, factors, factors, overfetch=4).collect()
    assert sorted({(r.request_id, sum(x.request_id == r.request_id for x in got)) for r in got}) == [(1, 4), (3, 4)]
