"""Whitening against exact fractions and a direct computation, and the eigenvector refinement on clustered spectra."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from coinlake.llm import whitening


def symmetric(values, seed=0):
    """A matrix with these eigenvalues, and its eigenvectors, in extended precision."""
    size = len(values)
    q = np.linalg.qr(np.random.default_rng(seed).normal(size=(size, size)))[0].astype(np.longdouble)
    for _ in range(3):
        q = q + q @ (np.eye(size) - q.T @ q) / 2
    a = (q * np.array(values, np.longdouble)) @ q.T
    return (a + a.T) / 2, q


@pytest.mark.parametrize(
    "values",
    [range(1, 65), [1, 1, 1, 2, 2, 3 - 1e-10, 3, 3 + 1e-10, 5, 8], [0, 0, 0, 1e-6, 1, 1 + 1e-9, 1 + 2e-9, 100], [0, 0, 0], [5]],
)
def test_refined_eigenvectors_are_exact_to_double_precision(values):
    a, _ = symmetric(values)
    found, x = whitening.refined_eigenvectors(a)
    scale = max(1, *values) if len(values) > 1 else 1
    assert np.abs(found - np.sort(values)).max() < 1e-15 * scale
    assert np.abs(a @ x - x * found).max() < 1e-15 * scale
    assert np.abs(x.T @ x - np.eye(len(values))).max() < 1e-15


def test_close_eigenvalues_keep_their_own_vectors():
    values = [1, 1 + 1e-10, 1 + 3e-10, 4]
    a, q = symmetric(values, seed=2)
    _, x = whitening.refined_eigenvectors(a)
    assert np.abs(np.abs(np.einsum("ij,ij->j", x, q)) - 1).max() < 1e-12


def fitted(spark, vectors):
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, x string, id int")
    rows = whitening.usable_vectors(table)
    return rows, whitening.fit_whitening(rows)


def test_equals_a_direct_computation(spark):
    draw = np.random.default_rng(4)
    good = (draw.normal(size=(300, 6)) * [3, 1, 0.5, 0.2, 0.1, 0.05] + 0.7).round(6).tolist()
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [math.nan] * 6, [math.inf] + [0.0] * 5, [1.0, 2.0], [1e300] + [0.0] * 5]
    rows, model = fitted(spark, good + odd + good[:2])
    grid = np.array([[math.floor(1024 * c) + 100000 for c in v] for v in good + good[:2]])
    assert model.n == len(grid) and model.sums == tuple(grid.sum(axis=0).tolist())
    centred = grid - grid.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(grid))
    assert np.allclose(model.eigenvalues, values[::-1], rtol=1e-9) and math.isclose(model.trace, values.sum(), rel_tol=1e-12)
    expected = centred @ vectors[:, ::-1] / np.sqrt(values[::-1])
    found = whitening.whiten(rows, model)
    for row in found.collect():
        place = row.id if row.id < 300 else row.id - len(odd)
        assert np.allclose(np.abs(row.whitened), np.abs(expected[place]), atol=1e-7)
        assert row.deviation == sum((model.n * int(x) - s) ** 2 for x, s in zip(grid[place], model.sums))
    assert whitening.identity_error(found, model) < 1e-9


def test_deviation_beyond_64_bits_is_null(spark):
    rows, model = fitted(spark, [[0.0, 1.0], [1e9, 3.0], [5.0, 2.0], [2.0, -4.0]])
    found = {r.id: r.deviation for r in whitening.whiten(rows, model).collect()}
    exact = {i: sum(((Fraction(4) * (math.floor(1024 * c) + 100000)) - s) ** 2 for c, s in zip(v, model.sums)) for i, v in enumerate([[0.0, 1.0], [1e9, 3.0]])}
    assert all(x > 2**63 for x in exact.values()) and found[0] is None and found[1] is None


def test_tables_without_variance_or_rows(spark):
    rows, model = fitted(spark, [[1.0, 2.0]] * 3)
    assert len(model.eigenvalues) == 0
    assert whitening.fit_whitening(rows.limit(0)) is None
    _, line = fitted(spark, [[float(i), 2.0 * i, 0.0] for i in range(5)])
    assert len(line.eigenvalues) == 1
