"""Whitening of embeddings: uncorrelated components of variance one.

Spark sums up the vectors and, around their mean, the products of their entries.
What is left is the eigenproblem of one small matrix, solved by contour
integration: inertia counts cut the spectrum into intervals that hold a few
eigenvalues each, the resolvent integrated around an interval keeps only its
eigenvectors, and a Rayleigh-Ritz step picks them out. The inertia counts also
tell how many there must be, so none is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

COMPONENTS = 32
PER_INTERVAL = 16  # eigenvalues of one contour
SPREAD = 4  # greatest eigenvalue of a contour over the least
NODES = 16  # quadrature nodes on the upper half of a contour


@dataclass
class Whitening:
    """A fitted whitening; ``components`` has one unit column per direction, by falling ``variances``."""

    n: int
    origin: np.ndarray  # one of the vectors; sums are taken relative to it
    offset: np.ndarray  # sum of all vectors less ``n`` times the origin
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def sums(self) -> list[int]:
        """The sum of every dimension, exact where all entries are whole numbers."""
        return [self.n * int(a) + int(b) for a, b in zip(self.origin, self.offset)]


def usable(vectors: DataFrame, vector: str, size: int | None = None) -> DataFrame:
    """The rows whose vector has no null or non-finite entry and, if given, ``size`` entries."""
    fine = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    rows = vectors.filter(F.col(vector).isNotNull() & (F.size(vector) > 0) & fine)
    return rows if size is None else rows.filter(F.size(vector) == size)


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow column of lists of equal length as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _summed(vectors: Column, df: DataFrame, terms) -> np.ndarray:
    """The sum over all rows of ``terms(rows)``, a flat array; each task hands on one such array."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                found = terms(matrix(batch.column(0)))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["k", "v"])

    sums = df.select(vectors.cast("array<double>")).mapInArrow(partial, "k long, v double").groupBy("k").agg(F.sum("v").alias("v"))
    return np.array([r["v"] for r in sums.orderBy("k").collect()])


def covariance(df: DataFrame, vectors: Column, n: int, mean_from: np.ndarray, offset: np.ndarray) -> np.ndarray:
    """The covariance of ``n`` vectors with mean ``mean_from + offset / n``; entries are centred before they are multiplied."""
    size = len(mean_from)

    def terms(rows: np.ndarray) -> np.ndarray:
        centred = rows - mean_from - offset / n
        return np.append(centred.T @ centred, centred.sum(axis=0))

    found = _summed(vectors, df, terms)
    products, rest = found[:size * size].reshape(size, size), found[size * size:] / n
    return products / n - np.outer(rest, rest)


def tridiagonal(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the eigenvalues of ``a`` (Householder reflections)."""
    a = a.copy()
    for k in range(len(a) - 2):
        x = a[k + 1:, k].copy()
        x[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(x)
        if length:
            x /= length
            a[k + 1:, k:] -= 2 * np.outer(x, x @ a[k + 1:, k:])
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ x, x)
    return np.diag(a).copy(), np.diag(a, -1).copy()


def count_above(form: tuple[np.ndarray, np.ndarray], shift: float) -> int:
    """How many eigenvalues lie above ``shift``: the positive pivots of the shifted tridiagonal matrix."""
    diagonal, beside = form
    tiny = np.finfo(float).tiny ** 0.5
    pivot, above = 1.0, 0
    for d, e in zip(diagonal.tolist(), [0.0, *beside.tolist()]):
        pivot = d - shift - e * e / pivot
        if abs(pivot) < tiny:
            pivot = -tiny
        above += pivot > 0
    return above


def _eigenvalue(form, k: int, low: float, high: float) -> float:
    """The ``k``-th greatest eigenvalue (from 1) between ``low`` and ``high``, by bisection on inertia counts."""
    while True:
        middle = (low + high) / 2
        if not low < middle < high:
            return middle
        if count_above(form, middle) >= k:
            low = middle
        else:
            high = middle


def _contour(a: np.ndarray, low: float, high: float, expected: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """The ``expected`` eigenpairs of ``a`` between ``low`` and ``high``."""
    size = len(a)
    basis = np.random.default_rng(size).standard_normal((size, min(size, 2 * expected + 4)))
    centre, radius = (low + high) / 2, (high - low) / 2
    turns = radius * np.exp(1j * np.pi * (np.arange(NODES) + 0.5) / NODES)
    best = None
    for _ in range(50):
        filtered = sum((t * np.linalg.solve((centre + t) * np.eye(size) - a, basis)).real for t in turns) / NODES
        q = np.linalg.qr(filtered)[0]
        values, vectors = np.linalg.eigh(q.T @ a @ q)
        basis = q @ vectors
        inside = (values > low) & (values < high)
        if np.count_nonzero(inside) == expected:
            pairs = values[inside], basis[:, inside]
            error = np.linalg.norm(a @ pairs[1] - pairs[1] * pairs[0], axis=0).max()
            if best is not None and error >= best[0] / 2:  # rounding is all that is left
                if best[0] <= 1e-10 * scale:
                    return best[1]
            if best is None or error < best[0]:
                best = error, pairs
    raise ArithmeticError(f"found no {expected} eigenvalues between {low} and {high}")


def leading_eigenpairs(a: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` greatest eigenvalues of a covariance and their unit vectors, as columns; those of no variance are left out."""
    size = len(a)
    scale = np.abs(a).sum(axis=1).max() if size else 0.0
    if not scale > 0:
        return np.empty(0), np.empty((size, 0))
    form, floor = tridiagonal(a), size * np.finfo(float).eps * scale
    k = min(k, count_above(form, floor))
    high, found, values, vectors = 1.01 * scale, 0, [], []
    while found < k:
        # An interval ends in a gap, so eigenvalues that are all but equal stay together, and is not much wider than
        # its distance from zero, so small eigenvalues are not lost at the edge of a large contour.
        top = _eigenvalue(form, found + 1, 0.0, high)
        last = max(found + 1, min(found + PER_INTERVAL, k, count_above(form, top / SPREAD)))
        edge = _eigenvalue(form, last, 0.0, high)
        while last < size:
            following = _eigenvalue(form, last + 1, -scale, high)
            if edge - following > 1e-6 * edge:
                break
            last, edge = last + 1, following
        low = (edge + following) / 2 if last < size else edge / 2
        e, u = _contour(a, low, high, last - found, scale)
        values.append(e), vectors.append(u)
        found, high = last, low
    # One more Rayleigh-Ritz step over all intervals makes the vectors orthogonal to each other as well.
    q = np.linalg.qr(np.concatenate(vectors, axis=1))[0]
    e, u = np.linalg.eigh(q.T @ a @ q)
    u = (q @ u)[:, ::-1][:, :k]
    return e[::-1][:k], u * np.where(u[np.abs(u).argmax(axis=0), np.arange(k)] < 0, -1.0, 1.0)


def fit(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> Whitening | None:
    """Fit a whitening to all usable rows of ``vectors``; None without any.

    Vectors of another length than most have are left out. Only sums reach the
    driver, as many as a vector has entries, squared.
    """
    size = usable(vectors, vector).agg(F.mode(F.size(vector), True)).first()[0]
    if size is None:
        return None
    rows, column = usable(vectors, vector, size), F.col(vector)
    origin = np.array(rows.select(column.cast("array<double>")).first()[0])
    found = _summed(column, rows, lambda x: np.append((x - origin).sum(axis=0), len(x)))
    n, offset = int(found[-1]), found[:-1]
    spread = covariance(rows, column, n, origin, offset)
    variances, directions = leading_eigenpairs((spread + spread.T) / 2, components)
    return Whitening(n, origin, offset, directions, variances, float(np.trace(spread)))


def whiten(vectors: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """The usable rows of ``vectors``, all their columns in ``row``, with ``whitened``: the value of each component."""
    to_white = model.components / np.sqrt(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            white = (matrix(batch.column(1)) - model.origin - model.offset / model.n) @ to_white if len(batch) else np.empty((0, 0))
            starts = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * to_white.shape[1])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(starts, pa.array(white.ravel()))],
                                             ["row", "whitened"])

    rows = usable(vectors, vector, len(model.origin)).select(F.struct("*").alias("row"), F.col(vector).cast("array<double>").alias("v"))
    return rows.mapInArrow(project, rows.select("row").schema.add("whitened", ArrayType(DoubleType())))


def identity_error(whitened: DataFrame, n: int, components: int) -> float:
    """The greatest entry of the covariance of ``whitened`` less the identity."""
    if not components:
        return 0.0
    zero = np.zeros(components)
    return float(np.abs(covariance(whitened, F.col("whitened"), n, zero, zero) - np.eye(components)).max())
