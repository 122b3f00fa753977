"""Whitening against a plain eigenvalue decomposition, and the solver on awkward matrices."""

import math

import numpy as np
import pytest

from nightledger.llm.bidiagonal import right_singular
from nightledger.llm.whitening import whiten

VECTORS = "vec_id long, embedding array<double>, component int, x string"


def expected(rows):
    """Plain version: distinct whole-number vectors, numpy's covariance and eigenvectors."""
    x = {i: [math.floor(64 * c) + 1_000_000 for c in v] for i, v in rows}
    fit = np.array(sorted({tuple(v) for v in x.values()}), dtype=object)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (fit * n - sums).astype(float) / n
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    return x, n, sums, values[::-1], vectors[:, ::-1]


@pytest.mark.parametrize("size", [5, 20])
def test_equals_plain_decomposition(spark, size):
    rng = np.random.default_rng(size)
    good = [(i, (rng.normal(size=size) * np.linspace(1, 3, size)).tolist()) for i in range(300)]
    good += [(1000 + i, good[i][1]) for i in range(100)]
    odd = [(2000, None), (2001, []), (2002, [None] + [0.5] * (size - 1)), (2003, [math.nan] * size),
           (2004, [math.inf] + [0.0] * (size - 1)), (2005, [1.0]), (2006, [1e300] * size)]
    table = spark.createDataFrame([(i, v, -1, "clash") for i, v in good + odd], VECTORS).repartition(5)
    found = whiten(table).collect()
    x, n, sums, values, vectors = expected(good)
    count = min(16, size)
    assert len(found) == len(good) * count and {r.vec_id for r in found} == set(x)
    signs = {}
    for r in found:
        offsets = [n * a - s for a, s in zip(x[r.vec_id], sums)]
        assert (r.n, r.deviation) == (n, sum(o * o for o in offsets))
        at = r.component - 1
        want = float(np.array(offsets, float) / n @ vectors[:, at] / math.sqrt(values[at]))
        sign = signs.setdefault(at, math.copysign(1, want * r.whitened) if abs(want) > 1e-6 else None) or 1
        assert abs(r.whitened * sign - want) < 1e-8
        assert abs(r.explained / (values[at] / values.sum()) - 1) < 1e-9 and r.identity_error < 1e-10


def test_without_variance_or_rows(spark):
    assert whiten(spark.createDataFrame([], VECTORS)).collect() == []
    same = spark.createDataFrame([(i, [1.0, 2.0], 0, "") for i in range(3)], VECTORS)
    assert whiten(same).collect() == []
    line = spark.createDataFrame([(i, [float(i), 2.0, -float(i)], 0, "") for i in range(9)], VECTORS)
    assert {r.component for r in whiten(line).collect()} == {1}


@pytest.mark.parametrize("matrix", [np.eye(12), np.diag(np.logspace(0, -12, 20)), np.zeros((6, 6)) + np.eye(6)[0],
                                    np.kron(np.eye(4), np.arange(1.0, 10).reshape(3, 3))])
def test_solver_with_equal_small_and_missing_values(matrix):
    values, vectors = right_singular(matrix, int(np.linalg.matrix_rank(matrix)))
    assert np.allclose(values, np.linalg.svd(matrix, compute_uv=False), rtol=1e-12, atol=1e-15)
    size = vectors.shape[1]
    assert np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-10
    assert np.abs(matrix.T @ matrix @ vectors - vectors * values[:size] ** 2).max() < 1e-12 * values[0] ** 2
