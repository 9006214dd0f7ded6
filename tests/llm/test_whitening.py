"""Whitening against a dense eigendecomposition."""

from __future__ import annotations

import numpy as np
import pytest

from immolake.llm import whitening


def whitened(spark, rows: list[tuple], most: int = 32):
    return whitening.whiten(spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>"), "vec_id", "vector", most).toPandas()


@pytest.mark.parametrize("n, width, most", [(400, 12, 5), (5, 12, 32), (900, 40, 3)], ids=["plain", "fewer rows than entries", "stops early"])
def test_equals_dense_eigenvectors(spark, n, width, most):
    random = np.random.default_rng(3)
    x = (random.standard_normal((n, width)) * np.linspace(5, 300, width)).astype(int) + 1_000_000
    found = whitened(spark, [(i, v.tolist()) for i, v in enumerate(x)], most)
    away = n * x - x.sum(axis=0)
    variances, directions = np.linalg.eigh(away.T @ away / n**3)
    k = min(most, width, n - 1)
    variances, directions = variances[::-1][:k], directions[:, ::-1][:, :k]
    got = found.sort_values(["vec_id", "component"]).whitened.to_numpy().reshape(n, k)
    want = away / n @ directions / np.sqrt(variances)
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-8)
    assert (found.groupby("vec_id").deviation.first() == (away**2).sum(axis=1)).all()
    assert np.allclose(found.groupby("component").explained.first(), variances / np.trace(away.T @ away / n**3))
    assert (found.n == n).all() and found.identity_error.max() < 1e-9


def test_equal_variances_are_all_found(spark):
    rows = [(2 * i + s, [0] * i + [1 - 2 * s] + [0] * (5 - i)) for i in range(6) for s in (0, 1)]
    found = whitened(spark, rows)
    assert found.component.nunique() == 6 and np.allclose(found.explained, 1 / 6)


def test_rows_that_take_no_part(spark):
    rows = [(1, [1, 2]), (1, [1, 2]), (None, [5, 3]), (2, None), (3, [1, None]), (4, []), (5, [1, 2, 3])]
    found = whitened(spark, rows)
    assert (found.n == 3).all() and found.vec_id.dropna().unique().tolist() == [1]
    assert len(found) == 3 * found.component.nunique()


@pytest.mark.parametrize("rows", [[], [(1, [4, 5])], [(1, [4, 5]), (2, [4, 5])]], ids=["empty", "one", "equal"])
def test_no_variance_no_rows(spark, rows):
    assert whitened(spark, rows).empty


def test_deviation_beyond_64_bits_is_null():
    assert whitening._deviations(np.array([[2_000_000_000, 3_000_000_000], [3_000_000_000, 1]])) == [None, 9 * 10**18 + 1]
    assert whitening._deviations(np.array([[3, 4]])) == [25]
