"""Whitening of vectors: principal components, each scaled to unit variance.

Three passes over the vectors give their mean, their scatter around it and a check of
the result; what reaches Spark's driver is as large as one scatter matrix, whatever
the number of vectors. There the scatter is factored by Cholesky's method with
pivots, and rotations make the factor's columns orthogonal: their norms then give the
eigenvalues and their directions the components, without ever squaring the factor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPONENTS = 32


@dataclass(frozen=True)
class Whitening:
    """What whitens a set of vectors: whitened = (vector - total / count) @ directions / sqrt(variances).

    ``directions`` has one unit column per component, by falling variance. ``explained``
    is each component's share of the whole variance, and ``identity_error`` the largest
    entry by which the covariance of the whitened vectors misses the identity.
    """

    count: int
    total: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def cholesky_factor(scatter: np.ndarray) -> np.ndarray:
    """A matrix G with scatter = G @ G.T, as many columns as the scatter's numerical rank; triangular in pivot order."""
    rest = np.array(scatter, float)
    least = np.diag(rest).max(initial=0.0) * len(rest) * np.finfo(float).eps
    columns = []
    while len(columns) < len(rest):
        pivot = int(np.argmax(np.diag(rest)))
        if rest[pivot, pivot] <= least:
            break
        column = rest[:, pivot] / np.sqrt(rest[pivot, pivot])
        columns.append(column)
        rest -= np.outer(column, column)
        rest[pivot, :] = rest[:, pivot] = 0.0
    return np.array(columns).reshape(len(columns), len(rest)).T


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """``factor`` with its columns made orthogonal by Jacobi rotations, by falling norm.

    Each sweep meets every pair of columns once, in rounds of pairs that share no column
    and so turn together.
    """
    n = factor.shape[1] + factor.shape[1] % 2
    turned = np.zeros((factor.shape[0], n))
    turned[:, : factor.shape[1]] = factor
    seats = np.arange(n)
    largest = 1.0
    while largest > 1e-15 * max(1, n) and n > 1:
        largest = 0.0
        for _ in range(n - 1):
            left, right = seats[: n // 2], seats[n // 2 :][::-1]
            x, y = turned[:, left], turned[:, right]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            size = np.sqrt(xx * yy)
            apart = np.divide(np.abs(xy), size, out=np.zeros_like(xy), where=size > 0)
            largest = max(largest, apart.max())
            turn = apart > 1e-16
            slope = np.where(turn, (yy - xx) / np.where(turn, 2 * xy, 1.0), 1.0)
            tangent = np.where(turn, np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1.0, slope)), 0.0)
            cosine = 1 / np.hypot(1.0, tangent)
            turned[:, left], turned[:, right] = cosine * (x - tangent * y), cosine * (tangent * x + y)
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
    order = np.argsort(-(turned * turned).sum(0), kind="stable")[: factor.shape[1]]
    return turned[:, order]


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """A column of equally long vectors as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1) if len(vectors) else np.zeros((0, 0))


def _summed(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """``measure`` of all rows: taken of each Arrow batch, added up per task, then place by place over all tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(as_matrix(batch["vector"]))
                total = part if total is None else total + part
        if total is not None:
            yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["place", "value"])

    rows = vectors.select("vector").mapInArrow(run, "place long, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    return np.array([r.value for r in sorted(rows)])


def usable(vectors: DataFrame) -> DataFrame:
    """The rows whose ``vector`` has entries, all of them finite numbers, and the commonest length (of equally common ones, the largest)."""
    entry = lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))
    whole = vectors.filter((F.size("vector") > 0) & F.coalesce(F.forall("vector", entry), F.lit(False)))
    length = whole.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.filter(F.size("vector") == F.lit(length["length"] if length else 0)).withColumn("vector", F.col("vector").cast("array<double>"))


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening:
    """The whitening of all rows of ``vectors`` (vector: array<double>; as ``usable`` returns them, others are ignored columns).

    Gives up to ``components`` components, fewer if the vectors span fewer dimensions;
    none for an empty table or for vectors that are all equal. Repeated rows count as
    often as they occur. Totals of whole numbers below 2^53 are exact.
    """
    first = _summed(vectors, lambda x: np.append(x.sum(0), len(x)))
    if not len(first):
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), np.zeros(0), 0.0)
    count, total = int(first[-1]), first[:-1]
    mean, size = total / count, len(total)

    def around_mean(x: np.ndarray) -> np.ndarray:
        x = x - mean
        return np.append((x.T @ x).ravel(), x.sum(0))

    around = _summed(vectors, around_mean)
    off = around[size * size :] / count
    covariance = around[: size * size].reshape(size, size) / count - np.outer(off, off)
    turned = orthogonal_columns(cholesky_factor(covariance))[:, :components]
    variances = (turned * turned).sum(0)
    directions = turned / np.sqrt(variances)
    # Of the two directions of a component, the one whose largest entry is positive.
    directions *= np.where(np.take_along_axis(directions, np.abs(directions).argmax(0)[None], 0)[0] < 0, -1.0, 1.0) if variances.size else 1.0
    found = variances.size
    if not found:
        return Whitening(count, total, directions, variances, variances, 0.0)

    def whitened_scatter(x: np.ndarray) -> np.ndarray:
        x = (x - mean) @ directions / np.sqrt(variances)
        return np.append((x.T @ x).ravel(), x.sum(0))

    check = _summed(vectors, whitened_scatter) / count
    error = np.abs(check[: found * found].reshape(found, found) - np.outer(check[found * found :], check[found * found :]) - np.eye(found)).max()
    return Whitening(count, total, directions, variances, variances / np.trace(covariance), float(error))


def whiten(vectors: DataFrame, whitening: Whitening, name: str = "whitened") -> DataFrame:
    """``vectors`` with one more column, ``name``: the whitened vector, one entry per component.

    The rows must be as long as those that the whitening was fitted on.
    """
    mean, scaled = whitening.total / max(whitening.count, 1), whitening.directions / np.sqrt(whitening.variances)

    def run(column: pa.Array) -> pa.Array:
        out = (as_matrix(column) - mean) @ scaled if len(column) else np.zeros((0, scaled.shape[1]))
        return pa.ListArray.from_arrays(pa.array(np.arange(len(out) + 1) * scaled.shape[1], pa.int32()), pa.array(out.ravel()))

    return vectors.withColumn(name, F.arrow_udf(run, "array<double>")("vector"))
