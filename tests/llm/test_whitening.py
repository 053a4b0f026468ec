"""Whitening against a dense eigenvalue solver and direct sums."""

from __future__ import annotations

import numpy as np
import pytest

from meterwise.llm.whitening import count_above, leading_eigenpairs, tridiagonal, whitened

SCHEMA = "vec_id bigint, embedding array<double>, n string"


def with_values(values, seed=0):
    turn, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(values),) * 2))
    return turn * np.array(values, float) @ turn.T


@pytest.mark.parametrize(
    "values",
    [
        [5.0],
        [3.0, 1.0],
        range(1, 65),
        [7.0] * 20 + [2.0] * 30 + [1.0] * 14,
        [1e6, *np.linspace(1, 1.001, 40)],
        np.geomspace(1, 1e-8, 50),
        [4.0, 3.0, 2.0] + [0.0] * 30,
        [0.0] * 5,
        np.random.default_rng(5).chisquare(9, 130),
    ],
)
def test_leading_eigenpairs(values):
    matrix, count = with_values(list(values)), 32
    want = np.sort(np.array(list(values), float))[::-1]
    want = want[want > 0][:count]
    got, vectors = leading_eigenpairs(matrix, count)
    assert got == pytest.approx(want, rel=1e-6)
    assert vectors.T @ vectors == pytest.approx(np.eye(len(want)), abs=1e-12)
    assert np.abs(matrix @ vectors - vectors * got).max(initial=0) <= 1e-11 * max(1, *values)


def test_inertia_counts():
    matrix = with_values([1, 2, 2, 3, 8])
    assert [count_above(tridiagonal(matrix), s) for s in (0, 1.5, 2.5, 4, 9)] == [5, 4, 2, 1, 0]


def test_whitened_vectors(spark):
    r = np.random.default_rng(2)
    vectors = r.standard_normal((300, 6)) @ r.standard_normal((6, 6)) + 40
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(vectors)] + [(0, vectors[0].tolist(), "clash")]  # a repeated row
    rows += [(900, None, ""), (901, [1.0, None, 1.0, 1.0, 1.0, 1.0], ""), (902, [float("nan")] * 6, ""), (903, [float("inf")] * 6, "")]
    found = whitened(spark.createDataFrame(rows, SCHEMA), components=4).collect()
    x = np.floor(64 * np.vstack([vectors, vectors[:1]]))
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    want = centred @ axes[:, ::-1] / np.sqrt(values[::-1])
    assert len(found) == 301 * 4
    deviation = ((301 * x.astype(int) - x.astype(int).sum(axis=0)) ** 2).sum(axis=1)
    for row in found:
        assert (row.n, row.deviation) == (301, deviation[row.vec_id]) and row.identity_error < 1e-10
        assert abs(row.whitened) == pytest.approx(abs(want[row.vec_id, row.component - 1]), abs=1e-9)
        assert row.explained == pytest.approx(values[-row.component] / values.sum(), rel=1e-9)


def test_odd_tables(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [], "")], SCHEMA)
    assert {(r.vec_id, r.component) for r in whitened(one).collect()} == {(1, 1), (2, 1)}  # an empty vector counts as zeros
    assert whitened(one.filter("vec_id = 1")).collect() == whitened(one.limit(0)).collect() == []
