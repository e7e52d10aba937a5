"""Whitening against a dense eigenvalue solver."""

import numpy as np
import pytest

from trendscope.llm import whitening


def triangle(a):
    r = np.zeros((a.shape[1], a.shape[1]))
    small = np.linalg.qr(a, mode="r")
    r[:len(small)] = small
    return r


RANDOM = np.random.default_rng(7)
CASES = {
    "random": RANDOM.normal(size=(300, 40)),
    "falling": RANDOM.normal(size=(200, 30)) * 10.0 ** -np.arange(30),
    "rising": RANDOM.normal(size=(200, 30)) * 10.0 ** np.arange(-29, 1),
    "flat": RANDOM.normal(size=(200, 2)) @ RANDOM.normal(size=(2, 12)),
    "ties": np.diag([3.0, 3, 3, 2, 2, 1]),
    "hidden ties": np.diag([3.0, 3, 3, 2, 2, 1]) @ np.linalg.qr(RANDOM.normal(size=(6, 6)))[0],
    "single": RANDOM.normal(size=(9, 1)),
    "nothing": np.zeros((4, 5)),
}


@pytest.mark.parametrize("name", CASES)
def test_singular_values_and_vectors(name):
    r = triangle(CASES[name])
    diagonal, upper, _ = whitening.bidiagonal(r)
    expected = np.linalg.svd(np.diag(diagonal) + np.diag(upper, 1), compute_uv=False)
    np.testing.assert_allclose(np.sqrt(whitening.dqds(diagonal, upper)), expected, rtol=1e-12, atol=1e-14 * expected[0])
    values, vectors = whitening.directions(r, 4)
    assert len(values) == min(4, np.linalg.matrix_rank(r))
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-13)
    np.testing.assert_allclose(r.T @ r @ vectors, vectors * values, atol=1e-12 * max(values, default=1))


def test_whitened_vectors(spark):
    rows = RANDOM.normal(size=(400, 6)) @ np.diag([5, 3, 2, 1, 1, 0.5])
    odd = [None, [], [1.0, None] * 3, [1.0, float("nan")] * 3, [float("inf")] * 6, [1.0, 2.0]]
    data = [*enumerate(rows.tolist()), (0, rows[0].tolist()), *((1000 + k, v) for k, v in enumerate(odd))]
    table = spark.createDataFrame(data, "vec_id long, embedding array<double>").selectExpr("*", "1 as x", "2 as id")
    found = whitening.whiten(table).collect()
    x = np.floor(rows * 256).astype(int)
    n, sums = len(x), x.sum(0)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == 401 * 4
    signs = {}
    for r in found:
        k, row = r["component"], x[r["vec_id"]]
        expected = (row - sums / n) @ vectors[:, -k] / np.sqrt(values[-k])
        sign = signs.setdefault(k, np.sign(expected * r["whitened"]))
        assert r["whitened"] == pytest.approx(sign * expected, rel=1e-9, abs=1e-9)
        assert r["deviation"] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) and r["n"] == n
        assert r["explained"] == pytest.approx(values[-k] / values.sum()) and r["identity_error"] < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]])
def test_without_variance_there_are_no_components(spark, rows):
    assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).count() == 0
