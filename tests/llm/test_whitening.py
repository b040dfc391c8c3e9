"""Components and whitened values against floating-point methods and exact arithmetic."""

import numpy as np
import pytest

from spanscope.llm.whitening import (
    characteristic_polynomial,
    fit_whitening,
    identity_error,
    largest_roots,
    products,
    roots_above,
    whiten,
)

SCHEMA = "vec_id long, embedding array<double>, deviation string, whitened int"


def table(spark, vectors):
    rows = [(i, None if v is None else [None if x is None else float(x) for x in v], "x", 1) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA)


def test_polynomial_of_an_integer_matrix(spark):
    parts = np.random.default_rng(3).integers(-9, 10, (7, 5))
    matrix = parts @ parts.T  # two of its roots are zero
    expected = [round(c) for c in np.poly(matrix)][::-1]
    assert characteristic_polynomial(spark, matrix.tolist()) == expected
    assert characteristic_polynomial(spark, [[0, 0], [0, 7]]) == [0, -7, 1]


def test_roots_with_repetition():
    polynomial = np.poly([5, 5, 3, 0]).round().astype(int).tolist()[::-1]
    assert [roots_above(polynomial, bound) for bound in (-1, 0, 2, 3, 4, 5)] == [4, 3, 3, 2, 2, 0]
    roots, shift = largest_roots(polynomial, 4)
    assert [-(-root >> shift) for root in roots] == [5, 5, 3]


def test_products_are_exact():
    rows = np.array([[2**50 - 1, -(2**49)], [3, 2**50 - 5]])
    exact = rows.astype(object)
    assert (products(rows) == exact.T @ exact).all()


def test_whitening_equals_floating_point(spark):
    vectors = np.random.default_rng(4).normal(size=(300, 12)) * np.arange(1, 13)
    odd = [None, [], [None] * 12, [float("nan")] * 12, [float("inf")] * 12, [1e30] * 12, [1.0, 2.0]]
    fitted = fit_whitening(table(spark, [*vectors.tolist(), *odd]), "embedding")
    found = whiten(table(spark, [*vectors.tolist(), *odd]), fitted, "vec_id", "embedding").cache()
    x = np.floor(1024 * vectors).astype(int)
    variances, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.allclose(fitted.variances, variances[::-1][:8], rtol=1e-9)
    assert np.isclose(fitted.total_variance, variances.sum())
    rows = sorted(found.collect())
    assert [row.vec_id for row in rows] == list(range(300))
    expected = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :8] / np.sqrt(variances[::-1][:8])
    assert np.allclose(np.abs([row.whitened for row in rows]), np.abs(expected), atol=1e-8)
    assert [int(row.deviation) for row in rows] == ((300 * x - x.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert identity_error(found, 8) < 1e-9


def test_components_of_nearly_equal_variance_are_told_apart(spark):
    # Two axes, turned by an angle, whose variances differ by about one part in 10**12.
    far, turn = 2**18, np.array([[3, 4], [-4, 3]])
    points = np.array([[far, 0], [-far, 0], [0, far], [0, -far]] * 500 + [[1, 0], [-1, 0]])
    fitted = fit_whitening(table(spark, (points @ turn / 1024).tolist()), "embedding")
    assert np.allclose(np.abs(fitted.components), [[0.6, 0.8], [0.8, 0.6]], atol=1e-12)


@pytest.mark.parametrize("vectors, components", [([], 0), ([[1, 2]] * 5, 0), ([[1, 0], [-1, 0]], 1), ([[1, 0], [-1, 0], [0, 1], [0, -1]], 2)])
def test_small_tables(spark, vectors, components):
    fitted = fit_whitening(table(spark, vectors), "embedding")
    assert (fitted.rows, fitted.components.shape[1]) == (len(vectors), components)
    found = whiten(table(spark, vectors), fitted, "vec_id", "embedding")
    assert found.count() == len(vectors)
    assert not components or identity_error(found, components) < 1e-12
