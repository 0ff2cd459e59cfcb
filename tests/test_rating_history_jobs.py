"""Rating quantiles, rating shifts and taste communities against SQL and plain loops."""

from __future__ import annotations

import os
import random
from collections import Counter
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import assert_same
from reelrank.operators import quantiles, shifts
from reelrank.plans.ratings import LIKED_MOVIES_SQL

RATINGS = "movie_id long, rating double, rated_ts timestamp"
START = datetime(2020, 1, 1, tzinfo=timezone.utc)


def test_quantiles_of_many_different_ratings_stay_within_one_percent(spark):
    rng = random.Random(3)
    rows = [(movie, rng.choice([rng.random() * 5, 4.0]), START + timedelta(days=day, seconds=i))
            for movie, per_day in ((1, 1_500), (2, 130), (3, 1)) for day in range(4) for i in range(per_day)]
    ratings = spark.createDataFrame(rows + [(1, 2.0, None), (4, 1.0, START + timedelta(days=9))], RATINGS)
    summaries = quantiles.daily_summaries(ratings).cache()
    assert summaries.groupBy("day", "movie_id").count().agg({"count": "max"}).first()[0] <= 2 * quantiles.RUNS
    for first, last in ((0, 0), (1, 2), (0, 3)):
        days = [date(2020, 1, 1) + timedelta(days=d) for d in (first, last)]
        got = {r.movie_id: r for r in quantiles.rating_quantiles(summaries, *days).collect()}
        assert got.keys() == {1, 2, 3}
        for movie, row in got.items():
            own = np.array([r for m, r, t in rows if m == movie and days[0] <= t.date() <= days[1]])
            assert row.n_ratings == len(own) and row.p10 <= row.p50 <= row.p90
            for q, value in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
                assert value in own and (own < value).mean() <= q + 0.01 and (own <= value).mean() >= q - 0.01
    with pytest.raises(ValueError, match="is after"):
        quantiles.rating_quantiles(summaries, date(2020, 1, 2), date(2020, 1, 1))


def test_summaries_of_late_ratings_are_appended(spark):
    rows = [(1, float(i % 6), START + timedelta(hours=i)) for i in range(90)]
    parts = [quantiles.daily_summaries(spark.createDataFrame(part, RATINGS)) for part in (rows, rows[::3], rows[::2])]
    whole = quantiles.daily_summaries(spark.createDataFrame(rows + rows[::3] + rows[::2], RATINGS))
    days = date(2020, 1, 2), date(2020, 1, 3)
    merged = quantiles.rating_quantiles(parts[0].union(parts[1]).union(parts[2]), *days)
    assert merged.collect() == quantiles.rating_quantiles(whole, *days).collect()


def test_slices_are_small_and_follow_each_other_in_time(spark):
    ratings = spark.range(30_000).selectExpr("1L AS movie_id", "CAST(id % 5 AS DOUBLE) AS rating", "timestamp_seconds(id) AS rated_ts")
    slices = shifts._slices(ratings).selectExpr("slice", "unix_seconds(rated_ts) AS at").groupBy("slice").agg(
        F.count("*").alias("n"), F.min("at").alias("first"), F.max("at").alias("last")).orderBy("slice").collect()
    assert max(s.n for s in slices) <= 4_096
    assert [s.first for s in slices] == [0] + [s.last + 1 for s in slices[:-1]] and slices[-1].last == 29_999


@pytest.mark.parametrize("slice_bits", [12, 5])
def test_shifts_of_a_movie_spread_over_many_slices(spark, monkeypatch, slice_bits):
    monkeypatch.setattr(shifts, "_SLICE_BITS", slice_bits)
    rng = random.Random(4)
    rows = [(1, min(5.0, rng.randint(0, 8) / 2 + (i > 2_200)), START + timedelta(minutes=i // 2)) for i in range(3_000)]
    rows += [(2, float(i % 2), START + timedelta(days=i)) for i in range(4)]  # first and last split tie
    rows += [(3, 4.0, START + timedelta(days=i)) for i in range(5)] + [(4, float(i), START) for i in range(5)]
    rng.shuffle(rows)
    odd = [(2, 5.0, None), (None, 1.0, START), (None, 4.0, START + timedelta(days=1))]
    got = {r.movie_id: r for r in shifts.rating_shifts(spark.createDataFrame(rows + odd, RATINGS)).collect()}
    assert got.keys() == {1, 2}
    for movie, row in got.items():
        own = sorted((t, r) for m, r, t in rows if m == movie)
        ratings, best = np.array([r for _, r in own]), (0, None)
        for i in range(1, len(own)):
            if own[i][0] != own[i - 1][0]:
                strength = abs(ratings[i:].mean() - ratings[:i].mean()) * np.sqrt(i * (len(own) - i) / len(own)) / ratings.std()
                if strength > best[0] + 1e-9:
                    best = strength, i
        strength, i = best
        assert (row.n_before, row.n_after, row.shifted_at.timestamp()) == (i, len(own) - i, own[i][0].timestamp())
        assert np.allclose([row.mean_before, row.mean_after, row.strength], [ratings[:i].mean(), ratings[i:].mean(), strength])


def spread_labels(links, rounds):
    labels = {movie: movie for movie in links}
    for _ in range(rounds):
        heard = {m: Counter([labels[m], *(labels[o] for o in others)]) for m, others in links.items()}
        labels = {m: min(votes, key=lambda label: (-votes[label], label)) for m, votes in heard.items()}
    return labels
