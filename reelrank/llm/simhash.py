"""Near-duplicates by SimHash, with pigeonring filtering of candidate pairs.

A 64-bit fingerprint is a ring of eight segments. If two fingerprints differ in at most
two bits, some segment starts a chain whose first l segments differ in at most l * 2 / 8
bits, for every l. So the first three segments of that chain are equal and the next four
differ in one bit at most, which leaves one pair of them equal, too: 40 equal bits form
the key under which fingerprints meet. Each meeting is then checked along the whole chain
and last by its full Hamming distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.components import local_components, whole_groups
from reelrank.operators.components import connected_components
from reelrank.session import materialize

SHINGLE_WORDS = 3
MAX_BITS = 2
SEGMENTS = 8
_WIDTH = 64 // SEGMENTS
#: Differing bits allowed in the first l segments of a chain.
_BUDGET = [l * MAX_BITS // SEGMENTS for l in range(SEGMENTS + 1)]
#: Keys with more fingerprints than this look partners up instead of comparing pairs.
_PAIRWISE = 2_000


def fingerprint(text: str | None) -> int:
    """SimHash of the text's word shingles: a bit is set if it is in over half of their hashes."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    n = max(1, len(words) - SHINGLE_WORDS + 1)
    starts = [0, *ends[:n - 1].tolist()]
    stops = (ends[min(len(words), SHINGLE_WORDS) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[i:j], 42) for i, j in zip(starts, stops)), np.uint64, n)
    bits = np.zeros(64, np.int64)
    for i in range(0, n, 4096):
        part = hashes[i:i + 4096].astype("<u8").view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fp) for every row of `docs`, from its whole text; fp is the fingerprint as a signed long."""
    def compute(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            fps = np.array([fingerprint(t) for t in batch["text"]], np.uint64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "fp": fps.view(np.int64)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(compute, "doc_id long, fp long")


def _ring_keys() -> list[tuple[int, int]]:
    """(start segment, mask of the bits that must be equal) of every way to meet."""
    mask = lambda segments: sum(0xFF << (_WIDTH * (s % SEGMENTS)) for s in segments)
    return [(i, mask([i, i + 1, i + 2, *pair])) for i in range(SEGMENTS) for pair in ((i + 3, i + 4), (i + 5, i + 6))]


def _linked(x: np.ndarray, y: np.ndarray, start: np.ndarray) -> np.ndarray:
    """True where x and y keep every budget of the chain from `start`, the last being the full distance."""
    diff = x ^ y
    alive = np.arange(len(x))
    chain = np.zeros(len(x), np.uint8)
    for l in range(1, SEGMENTS + 1):
        shift = ((start[alive] + l - 1) % SEGMENTS * _WIDTH).astype(np.uint64)
        chain[alive] += np.bitwise_count((diff[alive] >> shift) & np.uint64(0xFF))
        alive = alive[chain[alive] <= _BUDGET[l]]
    out = np.zeros(len(x), bool)
    out[alive] = np.bitwise_count(diff[alive]) <= MAX_BITS
    return out


def _links(group: pd.DataFrame) -> pd.DataFrame:
    """Links between fingerprints that share a key, as few as connect them."""
    keys, fp, start = group["key"].to_numpy(), group["fp"].to_numpy().view(np.uint64), group["start"].to_numpy()
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    sizes = np.diff(np.append(first, len(keys)))
    left = np.repeat(first + sizes, sizes) - np.arange(len(keys)) - 1  # later rows with the same key
    big = np.repeat(sizes > _PAIRWISE, sizes)
    a, b = [], []
    rows, step = np.flatnonzero((left > 0) & ~big), 1
    while len(rows):
        ok = _linked(fp[rows], fp[rows + step], start[rows])
        a.append(rows[ok])
        b.append(rows[ok] + step)
        step += 1
        rows = rows[left[rows] >= step]
    for i in first[sizes > _PAIRWISE]:
        # The key fixes 40 bits: try every change of one or two of the other 24.
        own = np.arange(i, i + left[i] + 1)
        own = own[np.argsort(fp[own], kind="stable")]
        values = fp[own]
        free = [bit for bit in range(64) if not int(group["mask"].iloc[i]) >> bit & 1]
        for flips in [*combinations(free, 1), *combinations(free, 2)]:
            wanted = values ^ np.uint64(sum(1 << bit for bit in flips))
            at = np.minimum(np.searchsorted(values, wanted), len(values) - 1)
            hit = np.flatnonzero((values[at] == wanted) & (wanted > values))
            hit = hit[_linked(values[hit], wanted[hit], start[own[hit]])]
            a.append(own[hit])
            b.append(own[at[hit]])
    if not a:
        return pd.DataFrame({"a": [], "b": []}, dtype=np.int64)
    a, b = np.concatenate(a), np.concatenate(b)
    root = local_components(len(keys), a, b)
    moved = np.flatnonzero(root != np.arange(len(keys)))
    ids = group["doc_id"].to_numpy()
    return pd.DataFrame({"a": ids[moved], "b": ids[root[moved]]})


def link_fingerprints(prints: DataFrame) -> DataFrame:
    """(a, b) links among distinct fingerprints (doc_id, fp) that differ in at most two bits.

    The links connect what is connected, but leave out pairs joined by others. Tasks read
    their keys in order and hold one key at a time, at most 2^24 fingerprints.
    """
    keys = F.explode(F.array(*[
        F.struct(F.lit(i).alias("start"), F.lit(_signed(m)).alias("mask"),
                 F.xxhash64(F.lit(k), F.col("fp").bitwiseAND(F.lit(_signed(m)))).alias("key"))
        for k, (i, m) in enumerate(_ring_keys())]))
    meetings = prints.select("doc_id", "fp", keys.alias("k")).select("doc_id", "fp", "k.*")

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, "key"):
            yield _links(group)

    return meetings.repartition("key").sortWithinPartitions("key").mapInPandas(link, "a long, b long")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of `docs`.

    component_id is the smallest doc_id that links of at most two differing bits reach.
    Texts without words, null ones included, have fingerprint zero and link like others.
    Rows that share a doc_id are one document; a row without doc_id gets a fingerprint,
    but joins no component (null).
    """
    prints = materialize(fingerprints(docs), "fingerprints")
    known = prints.where("doc_id IS NOT NULL")
    distinct = known.groupBy("fp").agg(F.min("doc_id").alias("doc_id"))
    # A document with several rows ties their fingerprints together.
    own = known.join(distinct.withColumnRenamed("doc_id", "first_id"), "fp").where("doc_id != first_id")
    repeated = known.groupBy("doc_id").agg(F.min("fp").alias("lo"), F.max("fp").alias("hi")).where("lo != hi")
    ties = own.join(repeated.select("doc_id"), "doc_id", "left_semi").selectExpr("doc_id AS a", "first_id AS b")
    components = connected_components(link_fingerprints(distinct).union(ties))
    of_print = (distinct.join(components, distinct["doc_id"] == components["node"], "left")
                .select("fp", F.coalesce("component", "doc_id").alias("component_id")))
    return (prints.join(of_print, "fp", "left")
            .select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"),
                    F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of `docs` without all but the first document of each component.

    Rows without doc_id stay; of rows that repeat a doc_id, one stays.
    """
    later = near_duplicates(docs).where("doc_id != component_id").select("doc_id").distinct()
    row = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("row "), F.monotonically_increasing_id()))
    key = "_".join(["row_key", *docs.columns])
    return docs.join(later, "doc_id", "left_anti").withColumn(key, row).dropDuplicates([key]).select(*docs.columns)
