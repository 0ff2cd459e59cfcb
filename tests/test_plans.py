"""Work that must not be repeated, or held in memory, as tables grow."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelrank.operators import factors as fx
from reelrank.operators import ratings as rt


def test_vector_lines_are_parsed_once(spark):
    text = F.concat(F.lit("["), F.col("id").cast("string"), F.lit(", 0.5"), F.when(F.col("id") != 2, "]").otherwise(""))
    lines = spark.range(4).select("id", text.alias("features"))
    found = fx.usable(fx.load_factors(lines, "movie"), 2)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("forall(") == 1
    assert {(r.id, tuple(r.features)) for r in found.collect()} == {(i, (float(i), 0.5)) for i in (0, 1, 3)}


def grouped_while_reading(table) -> bool:
    """Whether rows are grouped before they are shuffled (plans list the first step last)."""
    return "HashAggregate" in table._jdf.queryExecution().sparkPlan().toString().split("RepartitionByExpression")[-1].split("Exchange")[-1]


def test_copies_are_counted_where_equal_rows_meet(spark):
    rows = spark.range(6).selectExpr("id div 2 AS user_id", "id % 2 AS movie_id", "CAST(1.5 AS DOUBLE) AS rating").union(
        spark.createDataFrame([(0, 0, 1.5)], "user_id long, movie_id long, rating double"))
    found = rt.with_row_identity(rows, rows.columns, 7)
    assert not grouped_while_reading(found)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert sorted(tuple(r) for r in found.where("user_id = 0 AND movie_id = 0").collect()) == [(0, 0, 1.5, 1), (0, 0, 1.5, 2)]
