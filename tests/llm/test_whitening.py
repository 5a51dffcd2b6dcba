"""Eigenvectors to extended precision, and whitening against plain numpy."""

import numpy as np
import pytest

from crustline.llm import whitening


def matrix(values, seed=1):
    """A symmetric matrix with these eigenvalues, exact to extended precision."""
    n = len(values)
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(n, n)))[0].astype(np.longdouble)
    for _ in range(3):
        q = q @ (3 * np.eye(n) - q.T @ q) / 2
    a = (q * np.array(values, np.longdouble)) @ q.T
    return (a + a.T) / 2


@pytest.mark.parametrize(
    "values",
    [
        np.linspace(1, 40, 40),
        [1 + 1e-9 * i for i in range(12)] + [3, 3, 3, 50],
        [1] * 5 + [1 + 1e-12] * 3,
        [0, 0, 0, 1],
        [1e-9, 1e-9 + 1e-13, 1, 2],
        [5],
    ],
)
def test_clustered_eigenvalues(values):
    a = matrix(values)
    x = whitening.eigenvectors(a)
    found = ((a @ x) * x).sum(axis=0)
    assert np.abs(x.T @ x - np.eye(len(a))).max() < 1e-16
    assert np.abs(a @ x - x * found).max() < 1e-17 * max(1, max(values)) * len(a)
    assert np.allclose(np.sort(found), np.sort(values), rtol=0, atol=1e-15 * max(values))


def vectors(spark, rows):
    return spark.createDataFrame([(i, v, "x") for i, v in enumerate(rows)], "vec_id long, embedding array<float>, total string")


def test_whitened_vectors_far_from_zero(spark):
    rng = np.random.default_rng(4)
    x = np.round(rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) * 20) + 100_000
    odd = [None, [1.0, None, 2.0], [float("nan")] * 6, [float("inf")] * 6]
    table = vectors(spark, x.tolist() + odd)
    model = whitening.fit_whitening(table, 4)
    assert model.n == 400 and model.sums == x.sum(axis=0).astype(int).tolist()
    whitened = whitening.whiten(table, model)
    assert whitened.columns == table.columns
    assert whitening.identity_error(whitened) < 1e-12
    centred = x - x.mean(axis=0)
    e, u = np.linalg.eigh(centred.T @ centred / len(x))
    wanted = (centred @ u[:, ::-1] / np.sqrt(e[::-1]))[:, :4]
    found = np.array([r.embedding for r in whitened.orderBy("vec_id").collect()])
    assert np.allclose(np.abs(found), np.abs(wanted), atol=1e-5)  # the results are stored as floats here
    assert np.allclose(model.explained, e[::-1][:4] / e.sum())


def test_tables_without_variance(spark):
    for rows in ([], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3):
        table = vectors(spark, rows)
        model = whitening.fit_whitening(table, 4)
        assert model.projection.shape[1] == 0
        assert [r.embedding for r in whitening.whiten(table, model).collect()] == [[] for r in rows if r]


def test_shorter_vectors_end_in_zeros(spark):
    rows = [[1.0, 5.0], [2.0], [4.0, 1.0], [0.0, 0.0], []]
    model = whitening.fit_whitening(vectors(spark, rows), 2)
    filled = whitening.fit_whitening(vectors(spark, [(r + [0.0, 0.0])[:2] for r in rows]), 2)
    assert np.allclose(model.projection, filled.projection) and model.sums == filled.sums
