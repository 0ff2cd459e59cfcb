"""CSV exports of the trainer and catalog read with the right quoting and types."""

from __future__ import annotations

import tempfile
from reelrank.operators import ratings as rt
from reelrank.operators import users as us


def _write(text: str) -> str:
    d = tempfile.mkdtemp(prefix="csv-")
    with open(f"{d}/part-0.csv", "w") as f:
        f.write(text)
    return d


def test_random_methods(spark):
    rows = spark.range(1000).selectExpr("id AS user_id", "id % 7 AS movie_id", "1.0 AS rating")
    s = rt.sample_ratings(rows, 0.5, 42, method="random")
    assert 350 < s.count() < 650
    parts = rt.split_ratings(rows, (0.8, 0.2), 42, method="random")
    assert parts.count() == 1000 and set(r.part for r in parts.select("part").distinct().collect()) == {
        "train", "validation"}
