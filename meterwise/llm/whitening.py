"""Whitening of embeddings by their principal components.

Spark reduces all vectors to their mean and covariance, a matrix no larger than the square
of their length. Its leading eigenvectors are found by contour integration (FEAST, Polizzi,
2009): shifted systems, solved at a few complex points around an interval, project random
vectors onto the eigenvectors whose values lie in it, and a Rayleigh-Ritz step takes these
out. The number of eigenvalues in an interval is known beforehand from the signs of an
elimination (its inertia), so that none is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Points of the quadrature on a half circle, and eigenvalues that one circle should hold at most.
POINTS, HELD = 8, 12


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and side diagonal of a matrix with the same eigenvalues, by Householder reflections."""
    a = np.array(matrix, float)
    for k in range(len(a) - 2):
        v = a[k + 1 :, k].copy()
        v[0] += np.copysign(np.linalg.norm(v), v[0])
        size = np.linalg.norm(v)
        if size > 0:
            v /= size
            a[k + 1 :, :] -= 2 * np.outer(v, v @ a[k + 1 :, :])
            a[:, k + 1 :] -= 2 * np.outer(a[:, k + 1 :] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy()


def count_above(reduced: tuple[np.ndarray, np.ndarray], shift: float) -> int:
    """Eigenvalues greater than ``shift``: the positive pivots of the shifted matrix."""
    diagonal, side = reduced
    least = np.finfo(float).tiny / np.finfo(float).eps
    above, pivot, before = 0, 1.0, 0.0
    for x, y in zip(diagonal, [*side, 0.0]):
        pivot = x - shift - before * before / pivot
        if abs(pivot) < least:
            pivot = -least
        above += pivot > 0
        before = y
    return above


def contour_eigenpairs(matrix: np.ndarray, low: float, high: float, count: int, rounds: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` eigenvalues between ``low`` and ``high``, falling, and their unit eigenvectors as columns."""
    size = len(matrix)
    middle, radius = (low + high) / 2, (high - low) / 2
    nodes, weights = np.polynomial.legendre.leggauss(POINTS)
    turns = np.exp(1j * np.pi / 2 * (1 - nodes))
    inverses = [np.linalg.inv((middle + radius * turn) * np.eye(size) - matrix) for turn in turns]
    space = np.random.default_rng(0).standard_normal((size, min(size, 2 * count + 4)))
    last = np.inf
    for _ in range(rounds):
        space = sum(w * (radius * turn * (inverse @ space)).real for w, turn, inverse in zip(weights, turns, inverses)) / 2
        space, _ = np.linalg.qr(space)
        values, ritz = np.linalg.eigh(space.T @ matrix @ space)
        space = space @ ritz
        inside = np.argsort(np.abs(values - middle))[:count]
        error = np.linalg.norm(matrix @ space[:, inside] - space[:, inside] * values[inside], axis=0).max(initial=0)
        if error >= last / 2 and error <= 1e-9 * max(abs(low), abs(high)):
            break  # no closer within double precision
        last = error
    else:
        raise ArithmeticError(f"the eigenvalues between {low} and {high} did not settle")
    if ((values[inside] < low) | (values[inside] > high)).any():
        raise ArithmeticError(f"fewer than {count} eigenvalues found between {low} and {high}")
    inside = inside[np.argsort(-values[inside])]
    return values[inside], space[:, inside]


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns.

    The line is halved until an interval holds few eigenvalues, or is so narrow that those in
    it are equal; every interval with one of the first ``count`` is then solved by itself.
    Values that are zero within double precision are left out.
    """
    top = np.abs(matrix).sum(axis=1).max(initial=0)
    if not top > 0:
        return np.empty(0), np.empty((len(matrix), 0))
    scaled, reduced = matrix / top, tridiagonal(matrix / top)
    floor = 4 * len(matrix) * np.finfo(float).eps
    while 0 < count_above(reduced, floor) == count_above(reduced, 2 * floor):
        floor *= 2
    floor /= 1.5  # clear of the smallest value and of those that are zero
    found, open_intervals = [], [(floor, 1.01 + floor, count_above(reduced, floor), 0)]
    while open_intervals:
        low, high, above_low, above_high = open_intervals.pop()
        if above_low == above_high or above_high >= count:
            continue
        if above_low - above_high <= HELD or high - low < 1e-10:
            found.append(contour_eigenpairs(scaled, low, high, above_low - above_high))
            continue
        cut = _clear_cut(reduced, low, high)
        above = count_above(reduced, cut)
        open_intervals += [(low, cut, above_low, above), (cut, high, above, above_high)]
    if not found:
        return np.empty(0), np.empty((len(matrix), 0))
    # One more Rayleigh-Ritz step makes vectors of neighbouring intervals orthogonal.
    space, _ = np.linalg.qr(np.hstack([vectors for _, vectors in found]))
    values, ritz = np.linalg.eigh(space.T @ scaled @ space)
    return values[::-1][:count] * top, (space @ ritz)[:, ::-1][:, :count]


def _clear_cut(reduced: tuple[np.ndarray, np.ndarray], low: float, high: float) -> float:
    """A point near the middle of an interval with no eigenvalue close by."""
    cuts = low + (high - low) * (0.5 + 0.02 * np.array([0, 1, -1, 2, -2, 3, -3, 4, -4]))
    for width in (high - low) * 0.01 / 4.0 ** np.arange(12):
        for cut in cuts:
            if count_above(reduced, cut - width) == count_above(reduced, cut + width):
                return float(cut)
    return float(cuts[0])


def _rows(column: pa.Array, scale: float, size: int) -> np.ndarray:
    """Vectors as rows of whole numbers; what a shorter one lacks is 0."""
    values, lengths = column.flatten().to_numpy(zero_copy_only=False).astype(float), column.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(lengths), size))
    rows[np.arange(size) < lengths[:, None]] = np.floor(scale * values)
    return rows


def _sums(vectors: DataFrame, products: Callable[[pa.Array], np.ndarray], size: int) -> np.ndarray:
    """Sums over all vectors of ``size`` numbers that ``products`` makes of each batch."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((products(batch.column(0)) for batch in batches), np.zeros(size))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(total)], ["i", "part"])

    sums = np.zeros(size)
    for row in vectors.select("embedding").mapInArrow(add, "i int, part double").groupBy("i").agg(F.sum("part")).collect():  # one row for each number
        sums[row[0]] = row[1]
    return sums


def _covariance(vectors: DataFrame, centred: Callable[[pa.Array], np.ndarray], size: int, count: int) -> np.ndarray:
    """Covariance, with divisor ``count``, of rows whose mean is taken off."""
    upper = np.triu_indices(size)

    def products(column: pa.Array) -> np.ndarray:
        rows = centred(column)
        return (rows.T @ rows)[upper]

    matrix = np.zeros((size, size))
    matrix[upper] = matrix.T[upper] = _sums(vectors, products, len(upper[0])) / count
    return matrix


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def whitened(vectors: DataFrame, components: int = 32, scale: float = 64) -> DataFrame:
    """Vectors in uncorrelated coordinates of variance 1: one row per vector and component.

    ``vectors`` has (vec_id, embedding); other columns are ignored. Components are first
    multiplied by ``scale`` and rounded down, so that sums are exact. Returns vec_id,
    component (from 1, by falling variance), n (vectors used), deviation (n squared times the
    squared distance from the mean; null if too large for a long), whitened, explained (the
    component's share of the variance) and identity_error (how far the covariance of
    ``whitened``, measured over all vectors, is from the identity). A constant added to a
    component of all vectors changes none of them.

    Vectors that are null or hold a null or non-finite component are left out. A shorter vector
    counts as filled up with zeros. Directions without variance have no component: equal
    vectors, a single one and an empty table give no rows. Repeated rows count one by one.
    """
    used = vectors.select("vec_id", "embedding").filter(usable(F.col("embedding")))
    n, size = used.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    sums = _sums(used, lambda column: _rows(column, scale, size).sum(axis=0), size)
    mean = sums / max(n, 1)
    matrix = _covariance(used, lambda column: _rows(column, scale, size) - mean, size, max(n, 1))
    values, axes = leading_eigenpairs(matrix, components)
    turn, held = axes / np.sqrt(values), len(values)

    def project(column: pa.Array) -> np.ndarray:
        return (_rows(column, scale, size) - mean) @ turn

    centre = _sums(used, lambda column: project(column).sum(axis=0), held) / max(n, 1)
    identity = _covariance(used, lambda column: project(column) - centre, held, max(n, 1))
    error = float(np.abs(identity - np.eye(held)).max(initial=0))
    explained = values / max(np.trace(matrix), np.finfo(float).tiny)

    def distances(column: pa.Array) -> list[int | None]:
        apart = n * _rows(column, scale, size) - sums
        if (apart**2).sum(axis=1).max(initial=0) < 2.0**62:
            return (apart.astype(np.int64) ** 2).sum(axis=1).tolist()
        exact = [sum(int(x) ** 2 for x in row) for row in apart]
        return [x if x < 1 << 63 else None for x in exact]

    def result(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, column = batch.num_rows, batch.column(1)
            each = pa.array(np.repeat(np.arange(rows), held))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(each),
                    pa.array(np.tile(np.arange(1, held + 1, dtype=np.int32), rows)),
                    pa.array(np.full(rows * held, n, np.int64)),
                    pa.array(distances(column), pa.int64()).take(each),
                    pa.array(project(column).ravel()),
                    pa.array(np.tile(explained, rows)),
                    pa.array(np.full(rows * held, error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return used.mapInArrow(result, "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
