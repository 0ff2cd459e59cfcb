"""Near-duplicate vectors by an exact metric range join.

A few pivots part the vectors into cells. By the triangle inequality, a vector within
distance r of one in another cell is at most 2r farther from that cell's pivot than from its
own, so only such vectors are copied across. Cells then join on their own, in blocks of
bounded size, and report counts and connecting links instead of pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from reelrank.llm.components import local_components
from reelrank.operators.components import connected_components
from reelrank.session import materialize

MIN_COSINE = 0.9
PIVOTS = 12
#: Vectors in a block; a task holds two.
BLOCK = 8_192
_TILE = 256


def _matrix(vectors: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Vectors of `size` numbers as the rows of a matrix in double precision."""
    chunks = vectors.chunks if isinstance(vectors, pa.ChunkedArray) else [vectors]
    return np.concatenate([c.flatten().to_numpy() for c in chunks], dtype=np.float64).reshape(-1, size)


def _cells(distinct: DataFrame, pivots: np.ndarray, radius: float) -> DataFrame:
    """`distinct` with each vector's own cell, `home`, and all `cells` in which it is compared."""
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("vector")).to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                x = _matrix(rows.column("vector"), size)
                x /= np.linalg.norm(x, axis=1)[:, None]
                fit = np.array([p for p in pivots if len(p) == size]).reshape(-1, size)
                if not len(fit):
                    fit = np.eye(1, size)
                far = np.sqrt(np.maximum(0, 2 - 2 * x @ fit.T))
                own = far.argmin(axis=1)
                # Each pair of cells is joined in the lower one.
                near = far <= far.min(axis=1)[:, None] + 2 * radius + 1e-9
                row, cell = np.nonzero(near & (np.arange(len(fit)) <= own[:, None]))
                cells = pa.ListArray.from_arrays(np.searchsorted(row, np.arange(len(x) + 1)).astype(np.int32), size * 1000 + cell)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(size * 1000 + own), cells],
                                                 names=[*rows.schema.names, "home", "cells"])

    schema = StructType([*distinct.schema.fields, StructField("home", LongType()), StructField("cells", ArrayType(LongType()))])
    return distinct.mapInArrow(assign, schema)


def _join_blocks(rows: pa.Table, min_cosine: float) -> pa.Table:
    """Links between a block of a cell's own vectors and a block of all that lie in or near it.

    Cosines in single precision find the links; those too close to `min_cosine` for it are
    taken again in double precision.
    """
    size = len(rows["vector"][0])
    x = _matrix(rows["vector"], size)
    norms = np.linalg.norm(x, axis=1)
    unit = (x / norms[:, None]).astype(np.float32)
    slack = (size + 4) * float(np.finfo(np.float32).eps)
    ids, copies, home, own = (rows[name].to_numpy() for name in ("id", "copies", "is_home", "own"))
    a, b = np.flatnonzero(own), np.flatnonzero(~own)
    others = unit[b].T
    links, root = np.zeros(len(x), np.int64), np.arange(len(x))
    for i in range(0, len(a), _TILE):
        part = a[i:i + _TILE]
        cosines = unit[part] @ others
        p, q = np.nonzero(cosines >= min_cosine - slack)
        near = cosines[p, q] >= min_cosine + slack
        if not near.all():
            (left, at), (right, to) = (np.unique(k[~near], return_inverse=True) for k in (p, q))
            left, right = part[left], b[right]
            near[~near] = (x[left] @ x[right].T / (norms[left][:, None] * norms[right]) >= min_cosine)[at, to]
        p, q = part[p[near]], b[q[near]]
        once = ~home[q] | (ids[p] < ids[q])  # a pair of own vectors meets twice
        p, q = p[once], q[once]
        np.add.at(links, p, copies[q])
        np.add.at(links, q, copies[p])
        new = root[p] != root[q]
        if new.any():
            root = local_components(len(x), np.concatenate([np.arange(len(x)), p[new]]), np.concatenate([root, q[new]]))
    used = links > 0
    return pa.table({"id": ids[used], "links": links[used], "other": ids[root[used]]})


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE, pivots: int = PIVOTS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of `vectors` (vec_id, embedding).

    Cosines are taken in double precision. Vectors that are null, empty or zero or that hold
    null or non-finite numbers link with nothing, as do those of different lengths and rows
    without vec_id. Equal vectors are joined once and counted as often as they occur.
    """
    value = F.col("vector")
    kind = "array<float>" if vectors.select("embedding").dtypes[0][1] == "array<float>" else "array<double>"
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast(kind).alias("vector"))
    usable = F.coalesce(F.col("vec_id").isNotNull() & F.forall(value, lambda v: v.isNotNull() & (F.abs(v) < math.inf))
                        & F.exists(value, lambda v: v != 0), F.lit(False))
    rows = rows.withColumn("usable", usable)
    distinct = materialize(rows.where("usable").groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")),
                           "vectors")
    # Every row with the id that stands for its vector. Hashes are sorted faster than vectors.
    digest = F.xxhash64("vector").alias("digest")
    stand_ins = materialize(rows.select("*", digest).join(distinct.select("*", digest, F.lit(True).alias("usable")),
                                                          ["digest", "vector", "usable"], "left")
                            .select("vec_id", "id", "copies"), "vector_ids")
    chosen = distinct.orderBy(F.xxhash64("id"), "id").limit(pivots).collect()
    centres = [np.array(r["vector"]) / np.linalg.norm(r["vector"]) for r in chosen]
    placed = materialize(_cells(distinct, centres, math.sqrt(2 - 2 * min_cosine)), "cells")
    in_cells = placed.withColumn("cell", F.explode("cells")).withColumn("is_home", F.col("cell") == F.col("home"))
    sizes = in_cells.groupBy("cell").agg(F.ceil(F.count_if("is_home") / BLOCK).alias("own_blocks"),
                                         F.ceil(F.count("*") / BLOCK).alias("all_blocks"))
    sized = in_cells.join(F.broadcast(sizes), "cell")  # one row a pivot

    def blocks(own: bool) -> DataFrame:
        """Each row in its block, once for every block of the other kind."""
        mine, other = ("own_blocks", "all_blocks") if own else ("all_blocks", "own_blocks")
        at, to = ("left", "right") if own else ("right", "left")
        return (sized.where("is_home" if own else "own_blocks > 0").withColumn(at, F.pmod(F.xxhash64("id"), F.col(mine)))
                .withColumn(to, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
                .select("cell", "left", "right", "id", "copies", "vector", "is_home", F.lit(own).alias("own")))

    met = blocks(True).union(blocks(False))
    found = materialize(met.groupBy("cell", "left", "right").applyInArrow(
        lambda g: _join_blocks(g, min_cosine), "id long, links long, other long"), "vector_links")
    # A row id may carry several vectors; it is one node of the graph.
    ties = stand_ins.where("vec_id != id").selectExpr("id AS a", "vec_id AS b")
    components = connected_components(found.selectExpr("id AS a", "other AS b").union(ties))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    component = F.coalesce("component", "vec_id")
    return (stand_ins.join(links, "id", "left").join(components, F.col("vec_id") == F.col("node"), "left")
            .select("vec_id", F.coalesce(F.coalesce("links", F.lit(0)) + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
                    component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))
