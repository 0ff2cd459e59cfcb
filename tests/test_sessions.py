"""Lists within a visit, search pages and the backtest, on small rows made up for these tests."""

from __future__ import annotations

import datetime as dt

from reelrank import schemas
from reelrank.operators import catalog, recommend, sessions


def test_refresh_changes(spark):
    at = [dt.datetime(2026, 1, 1, 0, m) for m in range(9)]
    log = [(1, 5, 7, "refresh", [1, 2, None, 2], None, None, at[0]), (2, 5, 7, " RATE ", None, 2, 4.0, at[1]),
           (3, 5, 7, "rate", None, 9, 0.5, at[1]), (4, 5, 7, "rate", None, 9, 5.0, at[2]),
           (5, 5, 7, "rate", None, 1, 4.2, at[2]), (6, 5, None, "Refresh", [2, 3, 4], None, None, at[3]),
           (7, 5, 7, "refresh", None, None, None, at[3]), (8, 6, 7, "refresh", [1], None, None, at[4]),
           (9, None, 7, "refresh", [1], None, None, at[5]), (10, None, 7, "refresh", [1], None, None, at[6])]
    got = sessions.refresh_changes(spark.createDataFrame(log, schemas.SESSION_LOG)).orderBy("entry").collect()
    assert [tuple(r) for r in got] == [(6, 5, None, 2, 1, 3, 2), (7, 5, 7, 0, 0, 0, 0)]


def test_search_pages_fill_up(spark):
    rows = [(i, f"Film {i}" if i % 2 else "Other", ["Drama"], None, 0.0, 0) for i in range(1, 12)]
    movies = spark.createDataFrame(rows, "movie_id long, title string, genres array<string>, release_year int, "
                                         "average_rating double, total_ratings long")
    got = catalog.search_pages(movies, "FILM", limit=4).orderBy("movie_id").collect()
    assert [(r.page, r.position, r.movie_id) for r in got] == [
        (1, 1, 1), (1, 2, 3), (1, 3, 5), (1, 4, 7), (2, 1, 9), (2, 2, 11)]


def test_backtest_counts_hits(spark):
    tiers = spark.createDataFrame([(1, "profile"), (2, "stand_in"), (3, "profile")], "user_id long, source string")
    lists = spark.createDataFrame([(1, 10, 1), (1, 11, 2), (1, 12, 3), (2, 10, 1)], "user_id long, movie_id long, rank int")
    later = spark.createDataFrame([(1, 12), (1, 11), (1, 99), (4, 10)], "user_id long, movie_id long")
    got = recommend.backtest(tiers, lists, later).orderBy("user_id").collect()
    assert [tuple(r) for r in got] == [(1, "profile", 3, 3, 2, 2), (2, "stand_in", 1, 0, 0, None), (3, "profile", 0, 0, 0, None)]
