"""Connected components of an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b); component is the smallest node reachable.

    In each round every node follows its neighbour of the least random rank, and that one's
    choice in turn, and nodes that meet are merged. On average this leaves less than half of the
    nodes, however they are chained. Only keyed joins and aggregates are used; results between
    rounds lie in the shared checkpoint folder.
    """
    edges = materialize(edges.where("a != b").selectExpr("least(a, b) AS a", "greatest(a, b) AS b").distinct(), "edges")
    members, turn = None, 0
    while not edges.isEmpty():
        turn += 1
        both = edges.union(edges.selectExpr("b AS a", "a AS b"))
        rank = lambda node: f"struct(xxhash64({node}, {turn}) AS rank, {node} AS node)"
        chosen = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min(F.expr(rank("b"))).alias("best"))
                             .selectExpr("node", f"least(best, {rank('node')}).node AS next"), "chosen")
        parents = materialize(chosen.join(chosen.selectExpr("node AS next", "next AS parent"), "next").select("node", "parent"), "parents")
        if members is None:
            members = parents.withColumnRenamed("parent", "component")
        else:
            members = materialize(
                members.join(parents.selectExpr("node AS component", "parent"), "component", "left")
                .selectExpr("node", "coalesce(parent, component) AS component"), "members")
        edges = materialize(
            edges.join(parents.selectExpr("node AS a", "parent AS pa"), "a")
            .join(parents.selectExpr("node AS b", "parent AS pb"), "b").where("pa != pb")
            .selectExpr("least(pa, pb) AS a", "greatest(pa, pb) AS b").distinct(), "edges")
    if members is None:
        return edges.selectExpr("a AS node", "b AS component")
    least = members.groupBy("component").agg(F.min("node").alias("least"))
    return members.join(least, "component").selectExpr("node", "least AS component")
