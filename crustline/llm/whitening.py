"""Whitening of embeddings: uncorrelated components of variance one.

The covariance is summed up by all tasks over vectors that are centred first.
Its eigenvectors are computed in single precision, which is fast, and then
corrected in extended precision: each Ogita-Aishima iteration needs matrix
products only and doubles the number of right digits.  It cannot tell apart
eigenvectors whose eigenvalues nearly agree.  Such a cluster is solved as a
matrix of its own, with its mean eigenvalue taken off, where the small
differences fill the whole precision again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EXTENDED = np.longdouble
ROUNDS = 12
BLOCK_ROWS = 4096
TOTAL_SCHEMA = "row int, col int, total double"


def finite_vectors(vectors: DataFrame) -> DataFrame:
    """The rows of ``vectors`` whose ``embedding``, cast to doubles, is not null and holds finite numbers only."""
    x = F.col("embedding").cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vectors.withColumn("embedding", x).where(F.col("embedding").isNotNull() & ~bad)


def _matrices(batches: Iterable[pa.RecordBatch], width: int | None = None) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Blocks of rows and their vectors as a matrix; shorter vectors end in zeros."""
    for batch in batches:
        for at in range(0, len(batch), BLOCK_ROWS):
            rows = batch.slice(at, BLOCK_ROWS)
            lists = rows.column("embedding")
            sizes = np.diff(lists.offsets.to_numpy())
            out = np.zeros((len(rows), max(sizes.max(), width or 0)))
            out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy()
            yield rows, out


@dataclass
class Moments:
    """Number of vectors, their exact sums and their covariance."""

    n: int
    sums: list[Fraction]
    covariance: np.ndarray


def rough_mean(vectors: DataFrame) -> np.ndarray:
    """The mean of every dimension in single precision, so that subtracting it loses nothing."""

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1)
        for rows, x in _matrices(batches):
            total = np.pad(total, (0, max(0, x.shape[1] + 1 - len(total))))
            total[: x.shape[1] + 1] += np.r_[len(rows), x.sum(axis=0)]
        columns = [np.zeros(len(total), np.int32), np.arange(len(total), dtype=np.int32), total]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "col", "total"])

    sums = {r.col: r.total for r in vectors.select("embedding").mapInArrow(add, TOTAL_SCHEMA).groupBy("col").agg(F.sum("total").alias("total")).collect()}
    mean = np.array([sums.get(i + 1, 0.0) for i in range(max(sums, default=0))]) / max(1.0, sums.get(0, 0.0))
    return mean.astype(np.float32).astype(float)


def moments(vectors: DataFrame, centre: np.ndarray) -> Moments:
    """Sums and covariance, from products of the vectors minus ``centre``, a point near their mean.

    Every task adds up its own products and hands on one number for each pair
    of dimensions.
    """
    width = len(centre)
    high, low = np.triu_indices(width + 1)

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for _, x in _matrices(batches, width):
            y = np.column_stack([np.ones(len(x)), x - centre])
            total += y.T @ y
        columns = [high.astype(np.int32), low.astype(np.int32), total[high, low]]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["row", "col", "total"])

    total = np.zeros((width + 1, width + 1), EXTENDED)
    for r in vectors.select("embedding").mapInArrow(add, TOTAL_SCHEMA).groupBy("row", "col").agg(F.sum("total").alias("total")).collect():
        total[r.row, r.col] = total[r.col, r.row] = r.total
    n = total[0, 0]
    shift = total[0, 1:] / max(n, 1)
    sums = [int(n) * Fraction(float(c)) + Fraction(float(s)) for c, s in zip(centre, total[0, 1:])]
    return Moments(int(n), sums, total[1:, 1:] / max(n, 1) - np.outer(shift, shift))


def _clusters(values: np.ndarray, apart: float) -> Iterator[np.ndarray]:
    """Indexes of eigenvalues that follow one another at ``apart`` or less."""
    order = np.argsort(-values)
    cuts = np.flatnonzero(-np.diff(values[order]) > apart) + 1
    return (part for part in np.split(order, cuts) if len(part) > 1)


def _size(a: np.ndarray) -> float:
    return np.sqrt((a * a).sum())


def eigenvectors(a: np.ndarray, noise: float = 0.0) -> np.ndarray:
    """Unit eigenvectors of a symmetric matrix as columns, to the precision of its numbers.

    Matrices no larger than ``noise`` count as zero; where eigenvalues agree
    that closely, any basis of their eigenvectors is right.
    """
    size, norm, one = len(a), _size(a), np.eye(len(a), dtype=a.dtype)
    precision = size * size * np.finfo(a.dtype).eps
    noise = max(noise, precision * norm)
    if size < 2 or norm <= noise:
        return one
    x = np.linalg.eigh((a / norm).astype(np.float32))[1].astype(a.dtype)
    for _ in range(ROUNDS):
        r = one - x.T @ x
        s = x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(r))
        off = _size(s - np.diag(values))
        if off <= noise and _size(r) <= precision:
            break
        error = 2 * (off + norm * _size(r))
        gaps = values - values[:, None]
        near = np.abs(gaps) <= error
        x = x + x @ np.where(near, r / 2, (s + values * r) / np.where(near, 1, gaps))
        for part in _clusters(values, error):
            own = x[:, part]
            own = own + own @ (one[: len(part), : len(part)] - own.T @ own) / 2
            inner = own.T @ a @ own
            inner = (inner + inner.T) / 2 - np.trace(inner) / len(part) * one[: len(part), : len(part)]
            x[:, part] = own @ eigenvectors(inner, noise)
    return x


@dataclass
class Whitening:
    """What turns vectors into whitened components, the largest variance first."""

    n: int
    sums: list[Fraction]
    variances: np.ndarray
    explained: np.ndarray
    centre: np.ndarray
    shift: np.ndarray
    projection: np.ndarray


def fit_whitening(vectors: DataFrame, components: int) -> Whitening:
    """The whitening of all finite vectors, with at most ``components`` components.

    Directions without variance cannot be scaled to one and are left out; so
    an empty table, one vector or equal vectors have no component.
    """
    vectors = finite_vectors(vectors)
    centre = rough_mean(vectors)
    found = moments(vectors, centre)
    v = found.covariance
    directions = eigenvectors(v)
    variances = ((v @ directions) * directions).sum(axis=0)
    order = np.argsort(-variances, kind="stable")[:components]
    order = order[variances[order] > len(v) * 1e-13 * np.trace(v)]
    shift = np.array([float(s / max(1, found.n) - Fraction(float(c))) for s, c in zip(found.sums, centre)])
    projection = (directions[:, order] / np.sqrt(variances[order])).astype(float)
    explained = (variances[order] / max(np.trace(v), np.finfo(float).tiny)).astype(float)
    return Whitening(found.n, found.sums, variances[order].astype(float), explained, centre, shift, projection)


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """The finite ``vectors``, all columns, with ``embedding`` replaced by its whitened components.

    Rows whose vector is null or holds a null or non-finite entry go.  Of
    vectors of different lengths the shorter counts as ending in zeros, and
    entries beyond the longest fitted vector do not count.  Repeated rows stay
    repeated.
    """
    vectors = finite_vectors(vectors)
    width, components = model.projection.shape

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, x in _matrices(batches, width):
            values = (x[:, :width] - model.centre - model.shift) @ model.projection
            offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * components)
            lists = pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))
            at = rows.schema.get_field_index("embedding")
            yield pa.RecordBatch.from_arrays([lists if i == at else c for i, c in enumerate(rows.columns)], rows.schema.names)

    return vectors.mapInArrow(project, vectors.schema)


def identity_error(whitened: DataFrame) -> float:
    """The largest entry, in size, of the whitened vectors' covariance minus the identity."""
    v = moments(whitened, rough_mean(whitened)).covariance
    return float(np.abs(v - np.eye(len(v))).max(initial=0))
