"""Whitening of embeddings: projections that are uncorrelated and of variance one.

Vectors first go on a grid of whole numbers, so that equal vectors are found
and sums are exact in any order.  The model is fitted on each distinct vector
once, which keeps copies from bending it: Spark sums the vectors, then the
products of their differences from the mean.  The scatter matrix has one row
and column per dimension, whatever the number of vectors, and is factored here:

1. A pivoted Cholesky factorisation gives a triangular factor and leaves out
   what has no variance.
2. One-sided Jacobi rotations make the factor's columns orthogonal.  Their
   squared lengths are the eigenvalues and their directions the components.

The scatter matrix is never diagonalised itself, so small eigenvalues keep
their accuracy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.staging import Staging

LONG = 2.0 ** 63
LOW = (1 << 32) - 1


@dataclass(frozen=True)
class Whitening:
    """``sums`` of the ``n`` distinct vectors by dimension, and the components with the largest ``eigenvalues``.

    ``identity_error`` is the largest difference between the covariance of the
    whitened distinct vectors and the identity matrix.
    """

    n: int
    sums: list[int]
    eigenvalues: np.ndarray
    components: np.ndarray
    variance: float
    identity_error: float = 0.0

    def explained(self) -> list[float]:
        return [float(e / self.variance) for e in self.eigenvalues]


def on_grid(vector: Column, steps: int = 256) -> Column:
    """Entries in whole steps, rounded down; null for null and empty vectors and those with an entry that is no number."""
    known = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double") * steps) < LONG, F.lit(False)))
    return F.when(known & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c.cast("double") * steps)))


def of_usual_length(vectors: DataFrame, column: str) -> DataFrame:
    """Rows with a vector of the most frequent length, the longer one on a tie."""
    size = F.size(column)
    usual = (vectors.where(F.col(column).isNotNull()).groupBy(size.alias("size")).count()
             .orderBy(F.desc("count"), F.desc("size")).first())
    return vectors.where(size == usual["size"] if usual else F.lit(False))


def pivoted_cholesky(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``factor`` and ``order``: factor @ factor.T is ``a`` with rows and columns in that order.

    The largest remaining diagonal entry comes next.  The factor has as many
    columns as ``a`` has rank.
    """
    size = len(a)
    order, left, factor = np.arange(size), np.diag(a).copy(), np.zeros((size, size))
    least = size * np.finfo(float).eps * left.max(initial=0)
    for k in range(size):
        pivot = k + int(np.argmax(left[k:]))
        if left[pivot] <= least:
            return factor[:, :k], order
        for part in (order, left, factor):
            part[[k, pivot]] = part[[pivot, k]]
        factor[k, k] = np.sqrt(left[k])
        factor[k + 1:, k] = (a[order[k + 1:], order[k]] - factor[k + 1:, :k] @ factor[k, :k]) / factor[k, k]
        left[k + 1:] -= factor[k + 1:, k] ** 2
    return factor, order


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """``factor`` with its columns rotated in pairs until all are orthogonal.

    Every sweep meets each pair once.  Pairs without a common column are
    rotated together.
    """
    g, n = factor.T.copy(), factor.shape[1]
    seats = np.arange(n + n % 2)
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(len(seats) - 1):
            p, q = seats[:len(seats) // 2], seats[len(seats) // 2:][::-1]
            seats = np.concatenate([seats[:1], seats[-1:], seats[1:-1]])
            p, q = p[(p < n) & (q < n)], q[(p < n) & (q < n)]
            a, b, both = (g[p] ** 2).sum(1), (g[q] ** 2).sum(1), (g[p] * g[q]).sum(1)
            cosine = np.abs(both) / np.sqrt(a * b)
            worst = max(worst, cosine.max(initial=0))
            turn = cosine > 1e-16
            p, q, a, b, both = p[turn], q[turn], a[turn], b[turn], both[turn]
            slope = (b - a) / (2 * both)
            t = np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope))
            c = (1 / np.hypot(1, t))[:, None]
            s = c * t[:, None]
            g[p], g[q] = c * g[p] - s * g[q], s * g[p] + c * g[q]
        if worst < 1e-15:
            break
    return g.T


def principal_components(scatter: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of ``scatter`` above zero, falling, and their unit eigenvectors as rows."""
    factor, order = pivoted_cholesky(scatter)
    turned = orthogonal_columns(factor)
    lengths = np.sqrt((turned ** 2).sum(0))
    falling = np.argsort(-lengths, kind="stable")
    components = np.empty((len(falling), len(scatter)))
    components[:, order] = (turned[:, falling] / lengths[falling]).T
    return lengths[falling] ** 2, components


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _dimension_sums(fit: DataFrame) -> list[int]:
    """Exact sum of each dimension.  Halves of the entries are added apart, so that nothing overflows."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            x = _matrix(batch["x"])
            yield pa.RecordBatch.from_pydict({"i": np.arange(x.shape[1]), "high": (x >> 32).sum(0), "low": (x & LOW).sum(0)})

    parts = fit.mapInArrow(add, "i long, high long, low long").groupBy("i").agg(F.sum("high").alias("high"), F.sum("low").alias("low"))
    return [(r["high"] << 32) + r["low"] for r in sorted(parts.collect())]


def _scatter(fit: DataFrame, mean: np.ndarray) -> np.ndarray:
    """Products of the differences from ``mean``, summed over all vectors: in each task, then row by row."""
    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(mean), len(mean)))
        for batch in filter(len, batches):
            apart = _matrix(batch["x"]) - mean
            total += apart.T @ apart
        yield pa.RecordBatch.from_pydict({"i": np.arange(len(mean)), "row": list(total)})

    def add(parts: pa.Table) -> pa.Table:
        return pa.table({"i": parts["i"][:1], "row": [_matrix(parts["row"].combine_chunks()).sum(0)]})

    rows = fit.mapInArrow(multiply, "i long, row array<double>").groupBy("i").applyInArrow(add, "i long, row array<double>")
    return np.array([r["row"] for r in sorted(rows.collect())])


def _identity_error(whitened_fit: DataFrame, components: int) -> float:
    pairs = list(combinations_with_replacement(range(components), 2))
    if not pairs:
        return 0.0
    found = whitened_fit.agg(*[F.covar_pop(F.col("v")[a], F.col("v")[b]) for a, b in pairs]).first()
    return max(abs(c - (a == b)) for c, (a, b) in zip(found, pairs))


def fit_whitening(vectors: DataFrame, column: str = "x", components: int = 4) -> Whitening:
    """Fits on each distinct vector of whole numbers in ``column`` once; nulls are left out.

    All vectors must have one length.  There are fewer components where the
    vectors vary in fewer directions, and none for a single distinct vector.
    """
    fit = Staging(vectors.sparkSession, "whitening").keep(vectors.select(F.col(column).alias("x")).dropna().distinct(), "fit")
    n, sums = fit.count(), _dimension_sums(fit)
    if not n:
        return Whitening(0, [], np.zeros(0), np.zeros((0, 0)), 0.0)
    covariance = _scatter(fit, np.array([s / n for s in sums])) / n
    eigenvalues, directions = principal_components(covariance)
    model = Whitening(n, sums, eigenvalues[:components], directions[:components], float(np.trace(covariance)))
    return replace(model, identity_error=_identity_error(fit.select(whitened(F.col("x"), model)["values"].alias("v")), len(model.eigenvalues)))


def whitened(vector: Column, model: Whitening) -> Column:
    """``values``, the vector in each component, and ``deviation``, its squared distance from the mean times n squared.

    The deviation is exact, and null if it doesn't fit a long.
    """
    mean = np.array([s / model.n for s in model.sums])
    sums = np.array([s % (1 << 64) for s in model.sums], np.uint64).view(np.int64)
    weights = (model.components / np.sqrt(model.eigenvalues)[:, None]).T

    @F.arrow_udf("deviation long, values array<double>")
    def project(vectors: pa.Array) -> pa.Array:
        if not len(vectors):
            return pa.array([], pa.struct({"deviation": pa.int64(), "values": pa.list_(pa.float64())}))
        x = _matrix(vectors)
        apart = x - mean
        exact = ((x * model.n - sums) ** 2).sum(1)  # modulo 2 ** 64: right wherever the result fits
        deviation = pa.array(exact, mask=(apart ** 2).sum(1) * float(model.n) ** 2 >= LONG)
        return pa.StructArray.from_arrays([deviation, pa.array(list(apart @ weights), pa.list_(pa.float64()))], ["deviation", "values"])

    return project(vector)
