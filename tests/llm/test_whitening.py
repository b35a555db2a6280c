"""Whitened vectors against NumPy on the same whole numbers."""

import numpy as np

from reelrank.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, place int, x string, label int"


def table(spark, vectors, ids=None):
    rows = [(i, v, 1, "x", 0) for i, v in zip(ids or range(len(vectors)), vectors)]
    return spark.createDataFrame(rows, SCHEMA)


def test_same_as_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK", 16)  # several blocks of rows and of dimensions
    monkeypatch.setattr(whitening, "BLOCKS_AT_ONCE", 2)
    rng = np.random.default_rng(3)
    raw = (rng.normal(size=(150, 20)) @ rng.normal(size=(20, 20))).astype(np.float32)
    raw[100:] = raw[100]  # a vector that holds a third of all rows
    odd = [None, [*raw[0][:-1].tolist(), None], [*raw[0][:-1].tolist(), float("nan")], [*raw[0][:-1].tolist(), float("-inf")], [1.0, 2.0], []]
    found = whitening.whiten(table(spark, [*raw.tolist(), *odd]), components=6)
    x = np.floor(raw.astype(float) * 64).astype(np.int64) + 1_000_000
    n, s = len(x), x.sum(axis=0)
    centred = x - s / n
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1], directions[:, ::-1]
    expected = centred @ directions[:, :6] / np.sqrt(values[:6])
    rows = sorted(found.rows.collect())
    assert [r.vec_id for r in rows] == list(range(n)) and found.n == n
    assert [r.deviation for r in rows] == ((n * x - s) ** 2).sum(axis=1).tolist()
    got = np.array([r.whitened for r in rows])
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-9)
    assert np.allclose(got.T @ got / n, np.eye(6), atol=1e-9) and found.identity_error < 1e-9
    assert np.allclose(found.explained, values[:6] / values.sum(), rtol=1e-9)


def test_directions_without_variance(spark):
    rows = [[1.0, 2.0, 3.0], [2.0, 2.0, 3.0], [4.0, 2.0, 3.0], [4.0, 2.0, 3.0]]
    found = whitening.whiten(table(spark, rows, [5, 5, None, 7]))
    assert found.explained == [1.0]
    assert sorted(len(r.whitened) for r in found.rows.collect()) == [1, 1, 1, 1]


def test_nothing_to_whiten(spark):
    for vectors in ([], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5):
        assert whitening.whiten(table(spark, vectors)) is None
