"""Checks of the model jobs and the approximate statistics, which have no SQL form."""

from __future__ import annotations

import math
import tempfile

import numpy as np
from pyspark.sql import functions as F
from reelrank.plans import ratings


def test_approx_dataset_stats_within_bound(spark, medium):
    exact = ratings.dataset_stats(spark, medium).first()
    approx = ratings.approx_dataset_stats(spark, medium).first()
    assert approx.n_ratings == exact.n_ratings
    assert abs(approx.n_users - exact.n_users) <= 0.05 * exact.n_users
    assert abs(approx.n_movies - exact.n_movies) <= 0.05 * exact.n_movies


def test_registered_sample_and_split_bounds(spark, medium):
    n = ratings.clean_ratings(spark, medium).count()
    s = ratings.sample_ratings(spark, medium).count()
    assert abs(s - 0.001 * n) <= 4 * math.sqrt(n * 0.001 * 0.999) + 1
    parts = ratings.split_ratings(spark, medium)
    train = parts.filter(F.col("part") == "train").count()
    assert parts.count() == n and abs(train - 0.8 * n) <= 4 * math.sqrt(0.16 * n) + 1
