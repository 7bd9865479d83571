"""Whitening by exact components, against numpy's eigenvectors and plain integers."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from canvass.llm.whitening import (ROOT_BITS, characteristic_polynomial, exact_products, fit_whitening, identity_error, largest_roots,
                                   on_grid, primes_beyond, roots_above, with_whitened)


def fitted(spark, vectors, **options):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    model = fit_whitening(df, **options)
    return model, with_whitened(df, model)


def test_components_match_numpy(spark):
    draw = np.random.default_rng(2)
    vectors = draw.standard_normal((300, 12)) * np.linspace(1, 3, 12) + 5
    vectors[100:200] = vectors[100]
    model, whitened = fitted(spark, vectors.tolist(), components=5)
    grid = np.floor(64 * vectors)
    values, columns = np.linalg.eigh(np.cov(grid.T, bias=True))
    values, columns = values[::-1][:5], columns[:, ::-1][:, :5]
    assert np.allclose(model.values / 300**2, values, rtol=1e-12) and np.allclose(np.abs((columns * model.vectors).sum(axis=0)), 1, atol=1e-12)
    assert np.allclose(model.explained, values / np.cov(grid.T, bias=True).trace(), rtol=1e-12)
    rows = {r.vec_id: r for r in whitened.collect()}
    expected = np.abs((grid - grid.mean(axis=0)) @ columns / np.sqrt(values))
    assert np.allclose(np.abs([rows[i].whitened for i in range(300)]), expected, atol=1e-9)
    whole = grid.astype(int).astype(object)
    assert [int(rows[i].deviation) for i in range(300)] == ((300 * whole - whole.sum(axis=0)) ** 2).sum(axis=1).tolist()
    assert identity_error(whitened, 5) < 1e-12


@pytest.mark.parametrize("seed", range(3))
def test_polynomial_and_roots_are_exact(spark, seed):
    factor = np.random.default_rng(seed).integers(-50, 50, (7, 4 + seed)).astype(object)
    matrix = factor @ factor.T * 10**12
    polynomial = characteristic_polynomial(spark, matrix)
    power, expected = np.eye(7, dtype=int).astype(object), [1]
    for k in range(1, 8):
        expected.append(-int(np.trace(matrix @ power)) // k)
        power = matrix @ power + expected[-1] * np.eye(7, dtype=int).astype(object)
    assert polynomial == expected and roots_above(polynomial, 0) == 4 + seed
    roots = [r / 2**ROOT_BITS for r, times in largest_roots(polynomial, 7) for _ in range(times)]
    assert np.allclose(roots, np.linalg.eigvalsh(matrix.astype(float))[::-1][: 4 + seed], rtol=1e-9)


def test_repeated_and_missing_directions(spark):
    corners = [[s * (i == j) * 4.0 for j in range(6)] + [1.0, 0.0] for i in range(6) for s in (1, -1)]
    model, whitened = fitted(spark, corners)
    assert model.vectors.shape == (8, 6) and len(set(model.values)) == 1
    assert np.allclose(model.vectors.T @ model.vectors, np.eye(6), atol=1e-14) and np.allclose(model.vectors[6:], 0)
    assert identity_error(whitened, 6) < 1e-12


def test_odd_vectors_and_columns(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [None, 1.0], [nan, 1.0], [inf, 1.0], [1e300, 1.0], [1.0], [1.0, 2.0, 3.0]]
    good = [[0.1, 0.9], [-0.7, 0.2], [0.1, 0.9], [2e9, -3.0]]
    df = spark.createDataFrame([(None, v, "w", i) for i, v in enumerate(odd + good)], "vec_id long, embedding array<double>, whitened string, row int")
    model = fit_whitening(df)
    rows = with_whitened(df, model).orderBy("row").collect()
    assert model.n == 4 and [r.row for r in rows] == [8, 9, 10, 11] and rows[0].whitened == rows[2].whitened
    grid = np.floor(64 * np.array(good)).astype(int).astype(object)
    assert [int(r.deviation) for r in rows] == ((4 * grid - grid.sum(axis=0)) ** 2).sum(axis=1).tolist()
    for none in (df.limit(0), df.where("row = 8"), df.where("row = 0")):
        model = fit_whitening(none)
        assert len(model.values) == 0 and all(r.whitened == [] for r in with_whitened(none, model).collect())
        assert identity_error(with_whitened(none, model), 0) == 0


def test_products_of_large_numbers_are_exact():
    rows = np.random.default_rng(1).integers(-(2**55), 2**55, (50, 3))
    whole = rows.astype(object)
    assert (exact_products(rows) == whole.T @ whole).all()
    primes = primes_beyond(10**100)
    assert primes[0] == 2**31 - 1 and len(set(primes)) == len(primes) and all(pow(3, p - 1, p) == 1 for p in primes)
