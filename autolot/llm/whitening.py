"""Whitening of embeddings by spectral divide and conquer.

Spark adds up the covariance of all vectors. Its eigenvectors come from polar
decompositions alone: the unitary polar factor U of the covariance less a shift is
the matrix sign, so (U + I) / 2 projects on the directions whose variance is above
the shift. The projector splits the space in two, each half is split again, and
what remains are single components. Tasks then project and scale their vectors
with the few components they were sent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from autolot.session import ship_package

EPS = np.finfo("f8").eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The unitary polar factor of a symmetric matrix by dynamically weighted Halley steps."""
    size = len(a)
    x = a / np.linalg.norm(a)
    # A lower bound of the smallest singular value; too low a bound costs steps, not accuracy.
    low = max(np.linalg.norm(x, 1) / (np.sqrt(size) * np.linalg.cond(x, 1)), EPS)
    for _ in range(20):
        d = np.cbrt(4 * (1 - low ** 2) / low ** 4)
        root = np.sqrt(1 + d)
        p = root + np.sqrt(8 - 4 * d + 8 * (2 - low ** 2) / (low ** 2 * root)) / 2
        q = (p - 1) ** 2 / 4
        r = p + q - 1
        basis, _ = np.linalg.qr(np.vstack([np.sqrt(r) * x, np.eye(size)]))
        step = q / r * x + (p - q / r) / np.sqrt(r) * basis[:size] @ basis[size:].T
        step, done = (step + step.T) / 2, np.linalg.norm(step - x) <= np.cbrt(EPS) and abs(1 - low) < 10 * EPS
        x, low = step, min(low * (p + q * low ** 2) / (1 + r * low ** 2), 1.0)
        if done:
            break
    return x


def _split(a: np.ndarray) -> tuple[np.ndarray, int] | None:
    """An orthogonal basis whose first columns span the directions of larger variance, and
    their number; none if all variances are equal to rounding."""
    size, scale = len(a), np.linalg.norm(a)
    centre = np.trace(a) / size
    if np.linalg.norm(a - centre * np.eye(size)) <= 4 * size * EPS * scale:
        return None
    spread = np.linalg.norm(a - centre * np.eye(size)) / np.sqrt(size)
    best = None
    # The mean variance always has directions on both sides; a shift that hits a variance is moved.
    for shift in (np.median(np.diag(a)), centre, *(centre + spread * np.array([0.01, -0.01, 0.1, -0.1]))):
        projector = (polar_factor(a - shift * np.eye(size)) + np.eye(size)) / 2
        rank = round(float(np.trace(projector)))
        if not 0 < rank < size:
            continue
        basis = np.linalg.qr(projector @ np.random.default_rng(size).standard_normal((size, rank)))[0]
        basis = np.linalg.qr(projector @ basis, mode="complete")[0]
        left = np.linalg.norm(basis[:, rank:].T @ a @ basis[:, :rank])
        if best is None or left < best[0]:
            best = left, basis, rank
        if left <= 10 * size * EPS * scale:
            break
    return best and best[1:]


def principal_components(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    size = len(a)
    halves = _split(a) if size > 1 and count > 0 else None
    if halves is None:
        return np.diag(a)[:count].copy(), np.eye(size)[:, :count]
    basis, rank = halves
    values, vectors = [], []
    for part, want in ((basis[:, :rank], count), (basis[:, rank:], count - rank)):
        if want > 0:
            block = part.T @ a @ part
            found, axes = principal_components((block + block.T) / 2, want)
            values.append(found)
            vectors.append(part @ axes)
    values, vectors = np.concatenate(values), np.hstack(vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype("f8", copy=False)


def _total(vectors: DataFrame, part: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all vectors of a matrix that ``part`` gives for a batch of them.
    Each task adds up its own; rows of equal number then meet in one task."""
    def add_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            if len(batch):
                total = total + part(_matrix(batch.column(0)))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total))), pa.array(list(total))],
                                             names=["line", "total"])

    def add_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for line, values in zip(batch.column(0).to_pylist(), _matrix(batch.column(1)), strict=True):
                totals[line] = totals.get(line, 0) + values
        yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int64()),
                                          pa.array(list(totals.values()), pa.list_(pa.float64()))],
                                         names=["line", "total"])

    kind = "line long, total array<double>"
    found = vectors.mapInArrow(add_vectors, kind).repartition("line").mapInArrow(add_lines, kind).toArrow()
    found = found.sort_by("line")["total"].combine_chunks()
    return _matrix(found) if len(found) else np.zeros((0, 0))


def moments(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """Number, sums and covariance (divisor n, centred before multiplying) of a table's only column."""
    sums = _total(vectors, lambda x: np.append(len(x), x.sum(0))[None])
    if not len(sums):
        return 0, np.zeros(0), np.zeros((0, 0))
    n, sums = int(sums[0, 0]), sums[0, 1:]
    mean = sums / n

    def spread(x: np.ndarray) -> np.ndarray:
        return (x - mean).T @ (x - mean)

    return n, sums, _total(vectors, spread) / n


@dataclass
class Whitening:
    """What the vectors taught: their number and sums, all variance, and the components."""

    n: int
    sums: np.ndarray
    trace: float
    variances: np.ndarray
    axes: np.ndarray


def usable(vector: Column) -> Column:
    """Not null, not empty, every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def same_length(rows: DataFrame, vector: str) -> DataFrame:
    """The rows whose vectors are usable and as long as most (the shortest, in a tie)."""
    good = rows.filter(usable(F.col(vector)))
    length = good.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.filter(F.size(vector) == (length["n"] if length else 0))


def fit_whitening(rows: DataFrame, components: int = 8, vector: str = "embedding") -> Whitening:
    """Learn the whitening of ``rows``, which ``same_length`` has cleaned, from every vector.

    Only sums reach the driver: one matrix as wide and as high as a vector is long.
    """
    ship_package(rows.sparkSession)
    n, sums, covariance = moments(rows.select(F.col(vector).cast("array<double>")))
    variances, axes = principal_components(covariance, min(components, len(covariance)))
    return Whitening(n, sums, float(np.trace(covariance)), variances, axes)


def whiten(rows: DataFrame, model: Whitening, vector: str = "embedding") -> DataFrame:
    """``rows`` with ``whitened``: each vector less the mean, along each component, in
    units of its standard deviation. A component without variance gives zeros.
    Other columns pass through; an old column ``whitened`` is replaced."""
    ship_package(rows.sparkSession)
    varied = model.variances > EPS * max(model.trace, 0)
    scale = np.where(varied, 1 / np.sqrt(np.where(varied, model.variances, 1)), 0)
    sent = rows.sparkSession.sparkContext.broadcast((model.sums / max(model.n, 1), model.axes * scale))

    @F.arrow_udf("array<double>")
    def project(column: pa.Array) -> pa.Array:
        mean, axes = sent.value
        found = (_matrix(column) - mean) @ axes if len(column) else np.zeros((0, 1))
        return pa.ListArray.from_arrays(np.arange(len(found) + 1, dtype="i4") * found.shape[1], found.ravel())

    return rows.withColumn("whitened", project(F.col(vector).cast("array<double>")))
