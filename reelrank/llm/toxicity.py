"""Toxicity scores from FTRL-proximal logistic regression over hashed words.

Each document is a set of hashed features: its words, their truncated stems, word pairs
and pairs that skip one word. FTRL-proximal keeps a learning rate per coordinate and an
L1 penalty that leaves few weights above zero, so the trained model is a small table that
every task can hold, and long harmless documents don't gather a score from noise.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 20
#: Lengths at which a word is cut to stand for its inflected forms.
STEMS = (4, 5)
#: Scores from here on mark a document as toxic.
THRESHOLD = 0.7
_KINDS = 1 + len(STEMS)
_CACHE_WORDS = 200_000
#: Rows, and characters whose features are made, that are in memory at a time.
_ROWS, _SLICE = 500, 1_000_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_ENDS = "".join(map(chr, range(33, 48))) + ":;<=>?@[\\]^_`{|}~«»„“”’¿¡…"


class Settings(NamedTuple):
    """Training parameters; `max_rows` bounds the labelled sample the model is fitted on."""

    max_rows: int = 10_000
    epochs: int = 4
    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 3.0
    l2: float = 0.0


class _Words(dict):
    """Raw word -> row of `hashes`, which holds one hash per feature kind."""

    def __init__(self):
        super().__init__()
        self.hashes = np.zeros((1024, _KINDS), np.uint64)

    def clear(self) -> None:
        super().clear()
        self.hashes = self.hashes[:1024].copy()

    def __missing__(self, raw: str) -> int:
        word = raw.lower().strip(_ENDS)
        row = len(self)
        if row == len(self.hashes):
            self.hashes = np.concatenate([self.hashes, np.zeros_like(self.hashes)])
        forms = [word] + [f"{n}:{word[:n]}" for n in STEMS]
        self.hashes[row] = [zlib.crc32(x.encode("utf-8", "replace")) if word else 0 for x in forms]
        self[raw] = row
        return row


def _bucket(h: np.ndarray, kind: int) -> np.ndarray:
    mixed = (h + np.uint64(kind)) * _MIX
    return ((mixed ^ (mixed >> np.uint64(29))) % np.uint64(BUCKETS)).astype(np.int32)


def _slices(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """`texts` in slices of about _SLICE characters, each with the number of its first text."""
    part, size = [], 0
    for i, text in enumerate(texts):
        part.append(text or "")
        size += len(part[-1])
        if size >= _SLICE or i == len(texts) - 1:
            yield i + 1 - len(part), part
            part, size = [], 0


def _features(texts: list[str], known: _Words) -> tuple[np.ndarray, np.ndarray]:
    """(text number, bucket) of every feature occurrence in a list of whole texts."""
    if len(known) > _CACHE_WORDS:
        known.clear()
    split = [t.split() for t in texts]
    counts = np.array([len(w) for w in split], np.int64)
    rows = np.fromiter((known[w] for words in split for w in words), np.int64, int(counts.sum()))
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), counts)
    h = known.hashes[rows]
    owners, buckets = [], []
    for kind in range(_KINDS):
        owners.append(owner)
        buckets.append(_bucket(h[:, kind], kind))
    for gap in (1, 2):
        same = owner[:-gap] == owner[gap:]
        pair = h[:-gap, 0] * np.uint64(31) + h[gap:, 0] * np.uint64(gap * 7919)
        owners.append(owner[gap:][same])
        buckets.append(_bucket(pair, _KINDS + gap)[same])
    return np.concatenate(owners), np.concatenate(buckets)


def fit_ftrl(rows: list[tuple[int, np.ndarray]], settings: Settings) -> tuple[np.ndarray, np.ndarray, float]:
    """FTRL-proximal over (label, feature buckets) rows: buckets and weights above zero, and the bias."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)
    a, b, l1, l2 = settings.alpha, settings.beta, settings.l1, settings.l2

    def weights(i):
        zi = z[i]
        w = -(zi - np.sign(zi) * l1) / ((b + np.sqrt(n[i])) / a + l2)
        return np.where(np.abs(zi) <= l1, 0.0, w)

    for epoch in range(settings.epochs):
        for k in np.random.default_rng(epoch).permutation(len(rows)):
            label, x = rows[k]
            i = np.append(x, BUCKETS)  # the last coordinate is the bias
            w = weights(i)
            p = 1 / (1 + math.exp(-max(-35.0, min(35.0, float(w.sum())))))
            g = p - label
            step = (np.sqrt(n[i] + g * g) - np.sqrt(n[i])) / a
            z[i] += g - step * w
            n[i] += g * g
    w = weights(np.arange(BUCKETS + 1))
    used = np.flatnonzero(w[:-1])
    return used, w[used], float(w[-1])


def train_toxicity(labelled: DataFrame, settings: Settings = Settings()) -> pd.DataFrame:
    """Weights (bucket, weight) learnt from `labelled` (text, label 0 or 1); bucket -1 is the bias.

    Features are made where the texts lie; one task then runs the sequential updates over
    at most `settings.max_rows` rows, chosen by a hash of the text. Rows without a label
    are left out. Without any labelled row the table is empty and all scores are 0.5.
    """
    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _Words()
        for batch in batches:
            for first, texts in _slices(batch["text"].tolist()):
                owner, bucket = _features(texts, known)
                pairs = np.unique(owner.astype(np.int64) * BUCKETS + bucket)
                cuts = np.searchsorted(pairs, np.arange(1, len(texts)) * BUCKETS)
                yield pd.DataFrame({"label": batch["label"].to_numpy()[first:first + len(texts)],
                                    "chosen": batch["chosen"].to_numpy()[first:first + len(texts)],
                                    "x": [(p % BUCKETS).astype("<i4").tobytes() for p in np.split(pairs, cuts)]})

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["label", "x"])  # the same order whatever the partitioning
        used, w, bias = fit_ftrl([(y, np.frombuffer(x, "<i4")) for y, x in zip(rows["label"], rows["x"])], settings)
        return pd.DataFrame({"bucket": np.append(used, -1), "weight": np.append(w, bias)})

    sample = (labelled.select(F.col("text"), F.col("label").cast("int").alias("label"), F.xxhash64("text").alias("chosen"))
              .where("label IN (0, 1)").mapInPandas(features, "label int, chosen long, x binary")
              .orderBy("chosen", "label", "x").limit(settings.max_rows).select("label", "x"))
    return sample.groupBy(F.lit(1).alias("all")).applyInPandas(fit, "bucket long, weight double").toPandas()


def _scorer(docs: DataFrame, weights: pd.DataFrame):
    """A function that gives the scores of each batch of whole texts, for use inside tasks."""
    known = weights[weights["bucket"] >= 0]
    bias = float(weights.loc[weights["bucket"] == -1, "weight"].sum())
    shared = docs.sparkSession.sparkContext.broadcast((known["bucket"].to_numpy(np.int32), known["weight"].to_numpy()))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        table, known = np.zeros(BUCKETS), _Words()
        table[shared.value[0]] = shared.value[1]
        for batch in (b.slice(i, _ROWS) for b in batches for i in range(0, len(b), _ROWS)):
            total = np.full(len(batch), bias)
            for first, texts in _slices(batch.column("text").to_pylist()):
                owner, bucket = _features(texts, known)
                hit = table[bucket] != 0
                pairs = np.unique(owner[hit].astype(np.int64) * BUCKETS + bucket[hit])
                total[first:first + len(texts)] += np.bincount(pairs // BUCKETS, table[pairs % BUCKETS], len(texts))
            yield batch, 1 / (1 + np.exp(-np.clip(total, -35, 35)))

    return scores


def score_toxicity(docs: DataFrame, weights: pd.DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, score, predicted) for every row of `docs`, from its whole text.

    A feature counts once however often it occurs. Null and empty texts get the score of
    the bias alone. Rows that repeat or lack a doc_id are scored like any other.
    """
    scorer = _scorer(docs, weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, p in scorer(batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(p), pa.array((p >= threshold).astype("int32"))],
                                             names=["doc_id", "score", "predicted"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {id_type}, score double, predicted int")


def drop_toxic(docs: DataFrame, weights: pd.DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `docs` that score below `threshold`, with their own columns."""
    scorer = _scorer(docs, weights)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, p in scorer(batches):
            yield batch.filter(pa.array(p < threshold))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the third of the documents that training never sees."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 3 == 1, F.lit(False))


def train_on_labels(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> pd.DataFrame:
    """Fit on the labelled documents outside the held-out third."""
    chosen = (labels.where(~held_out() & F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.max_rows))
    return train_toxicity(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), settings)
