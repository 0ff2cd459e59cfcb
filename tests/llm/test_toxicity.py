"""Toxicity scoring: held-out accuracy on rows made up for the test."""

import math
import random

import numpy as np
import pytest

from reelrank.llm import toxicity
from reelrank.llm.toxicity import Settings, fit_ftrl, held_out, score_toxicity, train_on_labels

WORDS = [f"word{i}" for i in range(300)]


def made_up(n, seed=5):
    # Invented words; "blarg..." with changing endings plays the part of abuse.
    rng = random.Random(seed)
    rows, labels = [], []
    for i in range(n):
        toxic = i % 4 == 0
        words = rng.choices(WORDS, k=rng.randint(5, 200))
        if toxic:
            words += [f"blarg{rng.randint(0, 999)}" for _ in range(3)]
        rng.shuffle(words)
        rows.append((i, " ".join(words)))
        labels.append((i, int(toxic)))
    return rows, labels


def test_finds_unseen_abuse_and_leaves_other_rows_alone(spark):
    rows, labels = made_up(1200)
    rows += [(5000, None), (5001, ""), (5002, "word1 " * 200_000), (None, "word2 word3"), (5003, "word4"), (5003, "word4")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    weights = train_on_labels(docs, spark.createDataFrame(labels + [(7, None), (None, 1)], "doc_id long, toxic int"))
    scored = score_toxicity(docs, weights).withColumn("held_out", held_out()).collect()
    assert len(scored) == len(rows)
    truth = dict(labels)
    held = [r for r in scored if r.held_out and r.doc_id in truth]
    assert len(held) > 300
    assert sum(r.predicted == truth[r.doc_id] for r in held) / len(held) > 0.97
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in scored)
    assert all(r.predicted == 0 for r in scored if r.doc_id is None or r.doc_id >= 5000)


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    weights = train_on_labels(docs, none)
    assert [r.score for r in score_toxicity(docs, weights).collect()] == [0.5, 0.5]
    assert score_toxicity(docs.limit(0), weights).count() == 0


def test_fits_on_no_more_rows_than_allowed(spark, monkeypatch):
    def count_rows(rows, settings):
        return toxicity.np.array([0]), toxicity.np.array([float(len(rows))]), 0.0

    monkeypatch.setattr(toxicity, "fit_ftrl", count_rows)
    rows = [(doc_id, f"word{i} word{i + 1}") for doc_id in (0, 2, 3) for i in range(40)]  # ids that many rows repeat
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(0, 1), (2, 0), (3, 0)], "doc_id long, toxic int")
    for allowed, used in ((25, 25), (1000, docs.where(~held_out()).count())):
        weights = train_on_labels(docs, labels, Settings(max_rows=allowed))
        assert weights.loc[weights["bucket"] == 0, "weight"].tolist() == [used]


def test_weights_equal_a_plain_loop_over_coordinates():
    rng = np.random.default_rng(9)
    rows = [(int(rng.random() < 0.4), np.unique(rng.integers(0, 30, rng.integers(0, 12)))) for _ in range(80)]
    settings = Settings(epochs=3, alpha=0.7, beta=1.3, l1=0.4, l2=0.2)
    z, n = [0.0] * 31, [0.0] * 31  # the last coordinate is the bias

    def weight(i):
        if abs(z[i]) <= settings.l1:
            return 0.0
        sign = 1 if z[i] > 0 else -1
        return -(z[i] - sign * settings.l1) / ((settings.beta + n[i] ** 0.5) / settings.alpha + settings.l2)

    for epoch in range(settings.epochs):
        for k in np.random.default_rng(epoch).permutation(len(rows)):
            label, features = rows[k]
            used = [*features.tolist(), 30]
            weights = {i: weight(i) for i in used}
            gradient = 1 / (1 + math.exp(-sum(weights.values()))) - label
            for i in used:
                step = ((n[i] + gradient ** 2) ** 0.5 - n[i] ** 0.5) / settings.alpha
                z[i] += gradient - step * weights[i]
                n[i] += gradient ** 2
    buckets, found, bias = fit_ftrl(rows, settings)
    want = {i: weight(i) for i in range(30) if weight(i)}
    assert dict(zip(buckets.tolist(), found.tolist())) == pytest.approx(want) and bias == pytest.approx(weight(30))
