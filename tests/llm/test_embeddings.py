"""The range join against all pairs."""

import numpy as np
import pytest

from reelrank.llm import embeddings


@pytest.mark.parametrize("block", [8192, 40])
def test_links_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embeddings, "BLOCK", block)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(25, 12))
    vectors = [(c + rng.normal(size=12) * s).tolist() for c in centres for s in (0, 0, 0.1, 0.25, 0.3, 0.35, 0.4, 0.5, 1)]
    vectors += [vectors[0]] * 30 + [(np.array(vectors[9]) * 7).tolist()]
    odd = [None, [], [0.0] * 12, [None] + [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12, [1.0, 2.0], [1.0, 2.1]]
    rows = [(i, v, 0) for i, v in enumerate(vectors + odd)] + [(None, vectors[0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, links int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.link_vectors(table).collect()}
    n = len(vectors)
    x = np.array(vectors, np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = np.zeros((n + len(odd),) * 2, bool)
    near[:n, :n] = x @ x.T >= 0.9
    near[-2:, -2:] = True
    np.fill_diagonal(near, False)
    root = np.arange(len(near))
    for _ in range(len(near)):
        root = np.minimum(root, np.where(near, root, len(near)).min(axis=1))
    want = {i: (int(near[i].sum()), int(root[i]), bool(root[i] == i)) for i in range(len(near))} | {None: (0, None, True)}
    assert got == want
    assert embeddings.link_vectors(table.limit(0)).count() == 0


def test_each_vector_is_kept_once_however_many_cells_it_lies_near(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(60, 16))
    table = spark.createDataFrame([(i, 1, v.tolist()) for i, v in enumerate(x)], "id long, copies long, vector array<double>")
    placed = embeddings._cells(table, [v / np.linalg.norm(v) for v in x[:5]], 0.45)
    assert sorted(r.id for r in placed.select("id").collect()) == list(range(60))


def test_cosines_near_the_threshold_and_repeated_ids(spark):
    def at(cosine, side):
        return [cosine, side * (1 - cosine ** 2) ** 0.5]

    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (1, at(0.9 - 1e-9, -1)), (2, at(0.9 + 1e-9, 1))]
    got = embeddings.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert sorted(map(tuple, got.collect())) == [(1, 1, 1, True), (1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False)]
