"""The block scorer's selection equals a full stable sort, ties and exclusions included."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from reelrank.operators import scoring


def test_selection_matches_full_sort():
    rng = np.random.default_rng(1)
    for _ in range(20):
        nq, ni = 40, 250
        s = np.round(rng.normal(size=(nq, ni)), 1)  # coarse values: many ties
        ids = np.arange(ni) * 3
        k = rng.integers(1, 60, nq)
        ex = [list(rng.choice(ids, 5)) for _ in range(nq)]
        got = scoring._top_rows(np.arange(nq), k, ex, ids, s.copy())
        masked = s.copy()
        scoring._exclude(masked, ex, ids)
        for i in range(nq):
            order = [j for j in np.argsort(-masked[i], kind="stable") if np.isfinite(masked[i, j])][:k[i]]
            g = got[got.query_id == i].sort_values("rank")
            assert list(g.movie_id) == list(ids[order])
            assert list(g["rank"]) == list(range(1, len(order) + 1))


def test_scores_follow_index_order_sum():
    q = np.array([[0.1, 0.2, 0.3]])
    v = np.array([[0.7, 0.11, 0.0], [1.0, 0.0, 0.0]])
    s = scoring.score_matrix(q, v, None)
    assert s[0, 0] == (0.0 + 0.1 * 0.7) + 0.2 * 0.11 + 0.3 * 0.0
    r = scoring.score_matrix(np.array([[0.00005]]), np.array([[1.0]]), 4)
    assert r[0, 0] == 0.0001


def test_pair_scores_equal_block_scores(spark, small):
    from pyspark.sql import functions as F

    from reelrank.plans import inputs

    uf = inputs.user_factors(spark, small)
    q = uf.select(F.col("id").alias("query_id"), F.col("features").cast("array<double>").alias("vector"),
                  F.lit(5).alias("k"))
    items = inputs.movie_factors(spark, small).select(F.col("id").alias("movie_id"), "features")
    top = scoring.top_k_dot(q, items).toPandas()
    again = scoring.score_pairs(spark.createDataFrame(top[["query_id", "movie_id"]]), q, items).toPandas()
    merged = top.merge(again, on=["query_id", "movie_id"], suffixes=("_block", "_pair"))
    assert len(merged) == len(top) and (merged.score_block == merged.score_pair).all()


def test_many_blocks_equal_one_block(spark, small):
    from pyspark.sql import functions as F

    from reelrank.plans import inputs

    uf = inputs.user_factors(spark, small)
    q = uf.select(F.col("id").alias("query_id"), F.col("features").cast("array<double>").alias("vector"),
                  (F.col("id") % 7 + 1).cast("int").alias("k"),
                  F.array(F.lit(1).cast("bigint"), F.lit(2).cast("bigint")).alias("exclude"))
    items = inputs.movie_factors(spark, small).select(F.col("id").alias("movie_id"), "features")
    one = scoring.top_k_dot(q, items).toPandas().sort_values(["query_id", "rank"]).reset_index(drop=True)
    many = scoring.top_k_dot(q, items, query_chunk=5, item_block=9).toPandas().sort_values(
        ["query_id", "rank"]).reset_index(drop=True)
    assert len(one) > 0
    assert one.equals(many)


def test_huge_scores_pass_through():
    q = np.array([[1e10, 1.0]])
    v = np.array([[1e10, 0.5], [1.0, 0.25]])
    s = scoring.score_matrix(q, v, 4)
    assert s[0, 0] == 1e20 + 0.5 and s[0, 1] == 1e10 + 0.25


def test_tasks_get_movies_in_packs(spark, monkeypatch):
    def rows_of_task(*_):
        def count(batches):
            n = sum(batch.num_rows for batch in batches)
            yield pa.record_batch([pa.array([n]), pa.array([1], pa.int32()), pa.array([0]), pa.array([0.0]), pa.array([1], pa.int32())],
                                  ["query_id", "rank", "movie_id", "score", "k"])
        return count

    monkeypatch.setattr(scoring, "_make_slice_scorer", rows_of_task)
    queries = spark.createDataFrame([(i, [1.0, 2.0], 3) for i in range(5)], "query_id long, vector array<double>, k int")
    items = spark.range(2000).select(F.col("id").alias("movie_id"), F.array(F.lit(1.0), F.col("id").cast("double")).alias("features"))
    rows = sum(r.query_id for r in scoring.top_k_dot(queries, items, n_queries=5, n_items=2000).collect())
    assert 5 < rows < 50
