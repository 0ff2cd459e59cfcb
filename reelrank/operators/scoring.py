"""Top-k dot-product scoring.

The best movies of every query are found by a search that is exact, split over Spark's
tasks: queries are dealt into chunks and movies into slices of at most `item_block` rows,
and each (query chunk, movie slice) pair is one task. A task holds its slice, the queries
stream past it. Within the slice, movies lie in blocks, longest vectors first. No score
exceeds the product of both vectors' lengths, so a query skips the blocks that cannot
reach its k-th best score so far, and in the others only movies that may reach it are
scored to the last digit. A task returns k movies per query; a final per-query top-k is
needed only where movies fill several slices. Nothing ever materialises the query x movie
pairs.

Scores follow one rule everywhere: dot product over the common leading length, in
double, summed in index order; rounded half up to 4 decimals where requested;
ordered by score descending, then movie_id ascending.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Movies are copied once per query chunk, so chunks are large; a table too small to keep
# every core busy with them gets smaller ones. A slice of 2M movies takes some 250 MB.
QUERY_CHUNK = 65_536
LEAST_CHUNK = 1024
ITEM_BLOCK = 2_097_152
# Queries and movies compared at a time: their scores stay in a core's cache.
_SUB_BATCH = 256
_SUB_BLOCK = 2048

SCORED_SCHEMA = "query_id long, rank int, movie_id long, score double, k int"


def padded_matrix(col: pd.Series) -> np.ndarray:
    """Stack ragged vectors into a zero-padded float64 matrix."""
    lens = np.fromiter((0 if a is None else len(a) for a in col), dtype=np.int64, count=len(col))
    width = int(lens.max()) if len(lens) else 0
    m = np.zeros((len(col), width), dtype=np.float64)
    if width:
        parts = [np.asarray(a, dtype=np.float64) for a in col if a is not None and len(a)]
        if parts:
            m[np.arange(width)[None, :] < lens[:, None]] = np.concatenate(parts)
    return m


def score_matrix(q: np.ndarray, v: np.ndarray, digits: int | None) -> np.ndarray:
    """Scores of every query row against every item row, exactly as the SQL rule.

    The sum runs over positions in index order (no BLAS reordering), so results are
    bit-identical to `aggregate(zip_with(...))`; padded zeros add nothing.
    """
    s = np.zeros((q.shape[0], v.shape[0]), dtype=np.float64)
    tmp = np.empty_like(s)
    for d in range(min(q.shape[1], v.shape[1])):
        np.multiply(q[:, d:d + 1], v[None, :, d], out=tmp)
        s += tmp
    return _round_scores(s, digits)


def _round_scores(s: np.ndarray, digits: int | None) -> np.ndarray:
    """Round in place, half up, as the SQL expression does."""
    if digits is not None:
        scale = float(10 ** digits)
        raw = s.copy() if np.any(np.abs(s) >= 1e15) else None
        s *= scale
        s += 0.5
        np.floor(s, out=s)
        s /= scale
        if raw is not None:
            # Same rule as the SQL expression: huge values pass through unrounded.
            big = np.abs(raw) >= 1e15
            s[big] = raw[big]
    return s


def _exclude(scores: np.ndarray, excl, item_ids: np.ndarray) -> None:
    """Set the scores of each row's excluded ids to -inf (one vectorised lookup)."""
    lens = np.fromiter((0 if e is None else len(e) for e in excl), dtype=np.int64, count=len(excl))
    if not lens.sum():
        return
    flat = np.concatenate([np.asarray(e, dtype=np.int64) for e in excl if e is not None and len(e)])
    rows = np.repeat(np.arange(len(excl)), lens)
    cols = pd.Index(item_ids).get_indexer(flat)
    hit = cols >= 0
    scores[rows[hit], cols[hit]] = -np.inf


def _genre_mask(scores: np.ndarray, wanted, item_genres) -> None:
    """Set -inf where a query's non-empty wanted list shares no genre with the item.

    Genres are matched exactly through a query x genre and an item x genre incidence
    matrix; their product counts shared genres (exact in float32 for small counts).
    """
    vocab: dict = {}
    rows, cols = [], []
    for j, gs in enumerate(item_genres):
        for g in (gs if gs is not None else []):
            rows.append(j)
            cols.append(vocab.setdefault(g, len(vocab)))
    inc = np.zeros((len(item_genres), max(1, len(vocab))), dtype=np.float32)
    if rows:
        inc[rows, cols] = 1.0
    want = np.zeros((len(wanted), inc.shape[1]), dtype=np.float32)
    active = np.zeros(len(wanted), dtype=bool)
    for i, ws in enumerate(wanted):
        if ws is not None and len(ws):
            active[i] = True
            for g in ws:
                k = vocab.get(g)
                if k is not None:
                    want[i, k] = 1.0
    if active.any():
        shares = (want @ inc.T) > 0
        scores[active[:, None] & ~shares] = -np.inf


def _top_rows(qids, kvals, excl, item_ids, scores):
    """The k best items per query row (score desc, id asc), excluded ids removed.

    Items are in ascending id order. A partial selection finds each row's k-th best
    score; everything above it is taken, and ties at it are filled in id order, so
    the result equals a full sort without paying for one.
    """
    if excl is not None:
        _exclude(scores, excl, item_ids)
    n = scores.shape[1]
    kmax = int(min(kvals.max(), n))
    if kmax <= 0:
        return _empty()
    if kmax < n:
        kth = np.partition(scores, n - kmax, axis=1)[:, n - kmax][:, None]
        above = scores > kth
        tied = scores == kth
        need = kmax - above.sum(axis=1, keepdims=True)
        take = above | (tied & (np.cumsum(tied, axis=1) <= need))
    else:
        take = np.ones_like(scores, dtype=bool)
    rows, cols = np.nonzero(take)
    vals = scores[rows, cols]
    order = np.lexsort((cols, -vals, rows))
    rows, cols, vals = rows[order], cols[order], vals[order]
    starts = np.searchsorted(rows, np.arange(scores.shape[0]))
    rank = np.arange(len(rows)) - starts[rows] + 1
    keep = (rank <= kvals[rows]) & np.isfinite(vals)
    return pd.DataFrame({
        "query_id": np.asarray(qids)[rows[keep]],
        "rank": rank[keep].astype(np.int32),
        "movie_id": item_ids[cols[keep]],
        "score": vals[keep],
        "k": kvals[rows[keep]].astype(np.int32),
    })


def _empty() -> pd.DataFrame:
    return pd.DataFrame({"query_id": pd.Series([], dtype="int64"), "rank": pd.Series([], dtype="int32"),
                         "movie_id": pd.Series([], dtype="int64"), "score": pd.Series([], dtype="float64"),
                         "k": pd.Series([], dtype="int32")})


def _vectors(column: pa.Array) -> np.ndarray:
    """Ragged Arrow vectors as a zero-padded matrix of their own number type."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False)
    matrix = np.zeros((len(column), int(lengths.max(initial=0))), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


class _Slice:
    """The movies of one task in blocks, longest vectors first.

    With clusters (`_ib`), a block holds movies of one cluster only.
    """

    def __init__(self, movies: pa.Table, has_genres: bool):
        movies = movies.combine_chunks()
        ids = movies["movie_id"].to_numpy()
        vectors = _vectors(movies["features"].combine_chunks())
        length = np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64))
        cluster = movies["_ib"].to_numpy()
        order = np.lexsort((ids, -length, cluster))
        first = np.searchsorted(cluster[order], cluster[order])  # where the row's cluster begins
        block = (np.arange(len(ids)) - first) // _SUB_BLOCK
        order = order[np.lexsort((ids[order], block, cluster[order]))]
        self.ids, self.vectors = ids[order], vectors[order]
        new = np.r_[True, (np.diff(cluster[order]) != 0) | (np.diff(block) != 0)]
        self.starts = np.flatnonzero(new)
        self.stops = np.r_[self.starts[1:], len(ids)]
        self.clusters = cluster[order][self.starts]
        self.longest = np.maximum.reduceat(length[order], self.starts)
        self.lowest_id = self.ids[self.starts]
        self.genres = movies["genres"].take(order).to_pylist() if has_genres else None
        self.places = pd.Index(self.ids)

    def search(self, q: np.ndarray, k: np.ndarray, excluded: list | None, wanted: list | None,
               probed: np.ndarray | None, digits: int | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query row, movie id, score) of the k best movies per row of `q`, best first.

        `probed` tells for each query and cluster whether it is searched; by default all are.
        """
        width = min(q.shape[1], self.vectors.shape[1])
        q, n, step = q[:, :width], len(self.ids), 0.0 if digits is None else 0.5 * 10.0 ** -digits
        reach = np.sqrt((q * q).sum(axis=1))[:, None] * self.longest
        # What rounding errors in the quick scores can amount to.
        slack = reach * (width + 8) * float(np.finfo(self.vectors.dtype).eps)
        if probed is not None:
            reach = np.where(probed[:, self.clusters], reach, -np.inf)
        quick = q.astype(self.vectors.dtype)
        barred = np.zeros(0, np.int64)
        if excluded is not None and any(map(len, excluded)):
            rows = np.repeat(np.arange(len(q)), [len(e) for e in excluded])
            places = self.places.get_indexer(np.concatenate([np.asarray(e, np.int64) for e in excluded]))
            barred = np.unique(rows[places >= 0] * n + places[places >= 0])
        best = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        found, n_found = [best], 0
        kth, last_id = np.full(len(q), -np.inf), np.full(len(q), np.iinfo(np.int64).max)
        for b in np.argsort(-reach.max(axis=0), kind="stable"):
            start, stop = self.starts[b], self.stops[b]
            # A movie with the k-th best score is of use only with a lower id than that one's.
            least = kth + np.where(self.lowest_id[b] > last_id, step, -step) - slack[:, b]
            active = np.flatnonzero(~(reach[:, b] + slack[:, b] < least) & (reach[:, b] > -np.inf))
            if not len(active):
                continue
            fresh = active[np.isneginf(kth[active])]
            if len(fresh):
                scores = score_matrix(q[fresh], self.vectors[start:stop], digits)
                if wanted is not None:
                    _genre_mask(scores, [wanted[i] for i in fresh], self.genres[start:stop])
                top = _top_rows(fresh, k[fresh], None if excluded is None else [excluded[i] for i in fresh],
                                self.ids[start:stop], scores)
                found.append((top["query_id"].to_numpy(), top["movie_id"].to_numpy(), top["score"].to_numpy()))
                n_found += len(top)
                active = active[~np.isneginf(kth[active])]
            if len(active):
                scores, least = quick[active] @ self.vectors[start:stop, :width].T, least[active].astype(quick.dtype)
                hot = np.flatnonzero(~(scores.max(axis=1) < least))
                row, column = np.nonzero(~(scores[hot] < least[hot, None]))
                row, place = active[hot[row]], column + start
                if len(barred) and len(row):
                    key = row * n + place
                    free = barred[np.minimum(np.searchsorted(barred, key), len(barred) - 1)] != key
                    row, place = row[free], place[free]
                score = np.zeros(len(row))
                for d in range(width):
                    score += q[row, d] * self.vectors[place, d]
                score = _round_scores(score, digits)
                better = (score > kth[row]) | ((score == kth[row]) & (self.ids[place] < last_id[row]))
                better &= np.isfinite(score)
                row, place, score = row[better], place[better], score[better]
                if wanted is not None:
                    shares = np.fromiter((not len(wanted[r] or ()) or not set(wanted[r]).isdisjoint(self.genres[p] or ())
                                          for r, p in zip(row, place)), bool, len(row))
                    row, place, score = row[shares], place[shares], score[shares]
                found.append((row, self.ids[place], score))
                n_found += len(row)
            if len(fresh) or n_found > len(best[0]) // 4:
                best = self._merged(found, k)
                found, n_found = [best], 0
                ends = np.flatnonzero(np.r_[np.diff(best[0]) != 0, True][:len(best[0])])
                full = ends[np.diff(np.r_[-1, ends]) == k[best[0][ends]]]
                kth[best[0][full]], last_id[best[0][full]] = best[2][full], best[1][full]
        return self._merged(found, k)

    @staticmethod
    def _merged(found: list[tuple], k: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row, ids, score = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((ids, -score, row))
        row, ids, score = row[order], ids[order], score[order]
        keep = np.arange(len(row)) - np.searchsorted(row, row) < k[row]
        return row[keep], ids[keep], score[keep]


def _make_slice_scorer(digits: int | None, has_exclude: bool, has_genres: bool, probe: Callable | None):
    schema = pa.schema([("query_id", pa.int64()), ("rank", pa.int32()), ("movie_id", pa.int64()), ("score", pa.float64()), ("k", pa.int32())])

    def score_slice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        movies, held = [], None
        for batch in batches:
            packs = batch["_movies"]
            movies += [pa.ipc.open_stream(p.as_buffer()).read_all() for p in packs.drop_null()]
            queries = batch.filter(packs.is_null())
            if not queries.num_rows:
                continue
            if held is None:
                if not movies:
                    return
                held, movies = _Slice(pa.concat_tables(movies), has_genres), []
            for start in range(0, queries.num_rows, _SUB_BATCH):
                part = queries.slice(start, _SUB_BATCH)
                q, k = _vectors(part["vector"]), part["k"].to_numpy()
                lists = [[e if e is not None else [] for e in part[c].to_pylist()] if has else None
                         for c, has in (("exclude", has_exclude), ("wanted", has_genres))]
                row, ids, score = held.search(q, k, *lists, None if probe is None else probe(q), digits)
                rank = np.arange(len(row)) - np.searchsorted(row, row) + 1
                yield pa.record_batch([part["query_id"].to_numpy()[row], rank.astype(np.int32), ids, score, k[row]], schema=schema)
    return score_slice


def _pack_movies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Many movies of one slice as one value: it is copied to each chunk of queries at little cost."""
    for batch in batches:
        own_slice = batch["_slice"]
        movies = batch.drop_columns(["_slice"])
        for n in own_slice.unique():
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, movies.schema) as stream:
                stream.write_batch(movies.filter(pc.equal(own_slice, n)))
            yield pa.record_batch([pa.array([n.as_py()], pa.int32()), pa.array([sink.getvalue().to_pybytes()], pa.binary())], ["_slice", "_movies"])


def _blocks(n: int, size: int) -> int:
    return max(1, int(math.ceil(n / size)))


def _query_chunks(queries: DataFrame, n_queries: int, n_blocks: int, query_chunk: int) -> int:
    """How many chunks to cut the queries into: no more than the cores need."""
    busy = _blocks(3 * queries.sparkSession.sparkContext.defaultParallelism, n_blocks)
    return max(_blocks(n_queries, query_chunk), min(_blocks(n_queries, min(query_chunk, LEAST_CHUNK)), busy))


def top_k_dot(queries: DataFrame, items: DataFrame, *, digits: int | None = 4,
              n_queries: int | None = None, n_items: int | None = None, query_chunk: int = QUERY_CHUNK,
              item_block: int = ITEM_BLOCK, probe: Callable[[np.ndarray], np.ndarray] | None = None) -> DataFrame:
    """Exact top-k movies per query by dot product.

    queries: query_id bigint, vector array<double>, k int, optional exclude array<bigint>,
             optional wanted array<string> (with items' genres: keep only movies sharing a
             genre with a non-empty wanted list)
    items:   movie_id bigint, features array<float|double>, optional genres array<string>
    Returns query_id, rank, movie_id, score. `n_queries` / `n_items` are upper
    bounds used only to size the tasks; they are counted when not given.

    For an approximate search, items also carry `_ib`, their cluster, and `probe` tells for
    a matrix of query vectors which clusters each of them searches (queries x clusters).
    """
    has_exclude = "exclude" in queries.columns
    has_genres = "wanted" in queries.columns and "genres" in items.columns
    qcols = ["query_id", "vector", "k"] + (["exclude"] if has_exclude else []) + (["wanted"] if has_genres else [])
    queries = queries.select(*qcols).filter(F.col("k") >= 1)
    if n_items is None:
        n_items = items.count()
    if n_queries is None:
        n_queries = queries.count()
    n_slices = _blocks(n_items, item_block)
    n_chunks = _query_chunks(queries, n_queries, n_slices, query_chunk)

    def dealt(own: str, n_own: int) -> Column:
        return F.pmod(F.xxhash64(F.col(own).cast("long")), F.lit(n_own)).cast("int")

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    q = queries.select(*qcols, dealt("query_id", n_chunks).alias("_chunk"), each(n_slices).alias("_slice"))
    cluster = F.lit(0) if probe is None else F.col("_ib")
    it = items.select("movie_id", "features", *(["genres"] if has_genres else []), cluster.cast("int").alias("_ib"),
                      dealt("movie_id", n_slices).alias("_slice"))
    packs = it.mapInArrow(_pack_movies, "_slice int, _movies binary").select("*", each(n_chunks).alias("_chunk"))
    # One task per pair of chunk and slice; its movies come first.
    tasks = q.unionByName(packs, allowMissingColumns=True).repartitionById(
        n_chunks * n_slices, F.col("_chunk") * n_slices + F.col("_slice")).sortWithinPartitions(F.col("_movies").isNull())
    scored = tasks.drop("_chunk", "_slice").mapInArrow(_make_slice_scorer(digits, has_exclude, has_genres, probe), SCORED_SCHEMA)
    if n_slices == 1:
        # One slice: each task's ranks are already final.
        return scored.drop("k")
    # Each slice's survivors carry their query's k, so the merge needs no join back.
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col("movie_id"))
    ranked = scored.withColumn("rank", F.row_number().over(order))
    return ranked.filter(F.col("rank") <= F.col("k")).select(
        "query_id", F.col("rank").cast("int"), "movie_id", "score")


def score_pairs(pairs: DataFrame, queries: DataFrame, items: DataFrame, digits: int | None = 4) -> DataFrame:
    """Scores of given (query_id, movie_id) pairs: two equi-joins and the dot product
    expression, all inside whole-stage code generation.

    For re-scoring a supplied candidate table (for example a user's history, or the
    candidates of an approximate search); the candidates are never generated here.
    queries: query_id, vector; items: movie_id, features.
    """
    from reelrank.functions import numeric, vectors

    joined = (pairs.select("query_id", "movie_id").join(queries.select("query_id", "vector"), "query_id")
              .join(items.select("movie_id", "features"), "movie_id"))
    score = vectors.dot(F.col("vector"), F.col("features"))
    if digits is not None:
        score = numeric.round_half_up(score, digits)
    return joined.select("query_id", "movie_id", score.alias("score"))
