"""Whitened vectors against an eigendecomposition of the same covariance."""

import numpy as np
import pytest

from pipeworks.llm import whitening

VECTORS = "vec_id long, embedding array<float>, n int, component string"


def test_matches_eigendecomposition(spark):
    rng = np.random.default_rng(4)
    x = (rng.normal(size=(300, 12)) * np.linspace(0.3, 3, 12) @ np.linalg.qr(rng.normal(size=(12, 12)))[0]).astype(np.float32)
    x = np.concatenate([x, x[:5]])
    rows = [(i, v.tolist(), 0, "") for i, v in enumerate(x)]
    bad = [None, [], [1.0] * 11, [float("nan")] * 12, [float("inf")] * 12, [None] * 12, [1e30] * 12]
    rows += [(1000 + i, v, 0, "") for i, v in enumerate(bad)]
    got = whitening.whitened(spark.createDataFrame(rows, VECTORS), at_most=5).toPandas()
    whole = np.floor(64 * x.astype(np.float64)).astype(np.int64) + 1_000_000
    n, sums = len(x), whole.sum(axis=0)
    away = whole - sums / n
    values, vectors = np.linalg.eigh(np.cov(away.T, bias=True))
    assert len(got) == n * 5 and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    for k in range(1, 6):
        part = got[got.component == k].sort_values("vec_id")
        wanted = away @ vectors[:, -k] / np.sqrt(values[-k])
        wanted *= np.sign(wanted[0] * part.whitened.iloc[0])
        assert np.allclose(part.whitened, wanted, atol=1e-8)
        assert np.allclose(part.explained, values[-k] / values.sum(), rtol=1e-10)
        assert part.deviation.tolist() == np.square(n * whole - sums).sum(axis=1).tolist()


def test_tables_without_variance_or_rows(spark):
    same = spark.createDataFrame([(1, [0.5, 0.5], 0, ""), (2, [0.5, 0.5], 0, "")], VECTORS)
    assert whitening.whitened(same).count() == 0
    assert whitening.whitened(spark.createDataFrame([], VECTORS)).count() == 0
    line = spark.createDataFrame([(i, [float(i), 2.0 * i, 0.0], 0, "") for i in range(4)], VECTORS)
    assert {r.component for r in whitening.whitened(line).collect()} == {1}


@pytest.mark.parametrize("values", [
    [5, 5, 5, 2, 2, 1], [1, 1 + 1e-9, 1 + 2e-9, 0.5, 0.1, 1e-7], [1e9, 1, 1e-1, 0, 0, 0], [3, 2, 1, 0.5, 0.25, 0.1],
])
def test_equal_and_close_eigenvalues(values):
    turn = np.linalg.qr(np.random.default_rng(5).normal(size=(6, 6)))[0]
    for matrix in (turn @ np.diag(values) @ turn.T, np.diag(np.array(values, float))):
        matrix = (matrix + matrix.T) / 2
        found, vectors = whitening.leading_eigenpairs(matrix, 6)
        wanted = np.sort(values)[::-1][: len(found)]
        assert np.allclose(found, wanted, rtol=1e-12, atol=1e-14 * max(values))
        assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)
        assert np.allclose(matrix @ vectors, vectors * found, atol=1e-13 * max(values))


def test_counts_follow_the_spectrum():
    a = np.random.default_rng(6).normal(size=(20, 20))
    a, shifts = a + a.T, np.linspace(-12, 12, 50)
    assert whitening.eigenvalues_above(*whitening.tridiagonal(a), shifts).tolist() == [(np.linalg.eigvalsh(a) > s).sum() for s in shifts]


def test_sums_beyond_64_bits():
    assert whitening._squares(np.array([[3, 4], [1 << 33, 1]])) == [25, None]
