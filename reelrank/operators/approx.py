"""Approximate top-k candidate search: a k-means inverted file over movie vectors.

Movies are clustered with MLlib's k-means (about sqrt(n) clusters, 256 at most, so that
the fit takes no longer for a large catalog). For a query q
the best score inside cluster c is at most q.c + |q| r_c, where r_c is the
cluster's radius; each query probes the clusters with the highest bound until it
has covered `probe_fraction` of the movies, and only those movies are scored, with
the exact scorer, which keeps each cluster's movies together. Scores returned are
exact; only the candidate set is approximate.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.operators import scoring
from reelrank.session import materialize


def _padded(features, dims: int):
    """Vector padded (or cut) to `dims` positions, as doubles."""
    return F.transform(F.sequence(F.lit(0), F.lit(dims - 1)),
                       lambda i: F.coalesce(F.get(features, i).cast("double"), F.lit(0.0)))


# Iterations after which a fit that still moves its centres is stopped.
MAX_ITERATIONS = 100
# Above so many clusters, each iteration would compare all centres with each other in a job of its own.
MAX_CLUSTERS = 256
# Movies that the centres are fitted on; of more, an even share by hash. All are indexed.
FIT_ROWS = 65_536


def build_index(items: DataFrame, n_items: int, dims: int = 10, seed: int = 42,
                max_clusters: int = MAX_CLUSTERS, fit_rows: int = FIT_ROWS):
    """Cluster movies; returns (items with `_ib`, their cluster, centroids, radii, sizes).

    The centroids are fitted on about `fit_rows` movies at most until they settle; every
    movie belongs to its nearest one.
    """
    n_clusters = min(max_clusters, max(1, math.ceil(math.sqrt(n_items))))
    pts = items.select("movie_id", "features", array_to_vector(_padded(F.col("features"), dims)).alias("v"))
    pts = materialize(pts, "movie_points")
    n_points, parts = pts.count(), 1 << 30
    fitted = pts if n_points <= fit_rows else pts.filter(
        F.pmod(F.xxhash64("movie_id"), F.lit(parts)) < parts * fit_rows // n_points)
    model = KMeans(k=n_clusters, seed=seed, maxIter=MAX_ITERATIONS, initMode="random", featuresCol="v",
                   predictionCol="cluster").fit(fitted)
    centers = np.array([np.asarray(c, dtype=np.float64) for c in model.clusterCenters()])
    spark = items.sparkSession
    # Centroids as a small table (about sqrt(n) rows) joined on the cluster id.
    cen = spark.createDataFrame([(i, [float(x) for x in c]) for i, c in enumerate(centers)],
                                "cluster int, center array<double>")
    assigned = model.transform(pts).join(cen, "cluster")
    dist = F.sqrt(F.aggregate(
        F.zip_with(vector_to_array("v"), F.col("center"), lambda a, b: (a - b) * (a - b)),
        F.lit(0.0), lambda acc, x: acc + x))
    # Radius and size per cluster: one small aggregate (one row per cluster).
    per = assigned.groupBy("cluster").agg(F.max(dist).alias("r"), F.count(F.lit(1)).alias("n")).collect()
    radii = np.zeros(len(centers))
    sizes = np.zeros(len(centers), dtype=np.int64)
    for r in per:
        radii[r["cluster"]] = r["r"]
        sizes[r["cluster"]] = r["n"]
    return assigned.select("movie_id", "features", F.col("cluster").alias("_ib")), centers, radii, sizes


def cluster_probe(centers: np.ndarray, radii: np.ndarray, sizes: np.ndarray,
                  probe_fraction: float) -> Callable[[np.ndarray], np.ndarray]:
    """Which clusters to search for each row of a query matrix: those by descending upper
    bound until `probe_fraction` of all movies is covered."""
    dims, wanted = centers.shape[1], probe_fraction * float(sizes.sum())

    def probe(vectors: np.ndarray) -> np.ndarray:
        q = np.zeros((len(vectors), dims))
        q[:, :vectors.shape[1]] = vectors[:, :dims]
        bound = q @ centers.T + np.sqrt((q * q).sum(axis=1))[:, None] * radii
        order = np.argsort(-bound, axis=1, kind="stable")
        before = np.cumsum(sizes[order], axis=1) - sizes[order]
        probed = np.zeros(bound.shape, bool)
        np.put_along_axis(probed, order, before < wanted, axis=1)
        return probed

    return probe


def approx_top_k(queries: DataFrame, items: DataFrame, n_queries: int, n_items: int,
                 probe_fraction: float = 0.5, dims: int = 10, seed: int = 42) -> DataFrame:
    if n_items == 0:
        # No movie vectors: nothing to index or score.
        return queries.sparkSession.createDataFrame([], "query_id long, rank int, movie_id long, score double")
    clustered, *clusters = build_index(items, n_items, dims, seed)
    return scoring.top_k_dot(queries, clustered, n_queries=n_queries, n_items=n_items,
                             probe=cluster_probe(*clusters, probe_fraction))
