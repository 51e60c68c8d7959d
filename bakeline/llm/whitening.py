"""Whiten embeddings: rotate them onto the covariance's eigenvectors and scale each to one.

The covariance comes from exact integer sums, added up in tasks and then by Spark, so it
doesn't depend on how rows are dealt. Its eigenvectors are first computed in single precision
and then refined by matrix products in extended precision (Ogita and Aishima's iteration).
Eigenvalues too close to be told apart so far are solved again on their own small subspace.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from ..session import ship_package
from .frames import add_columns, without

# Entries become whole multiples of 1 / SCALE, moved up by OFFSET.
SCALE, OFFSET = 1024, 100_000
# Rows whose products are summed in doubles at a time, and the largest centred entry for which
# such a sum of squares is exact. Rows with larger entries are summed as Python integers.
ROWS_AT_ONCE, EXACT_ENTRY = 1 << 12, 1 << 20
# A component whose eigenvalue is a smaller share of their sum has no spread to scale.
NO_SPREAD = 1e-13


def _integers(column: pa.Array) -> np.ndarray:
    """The vectors as rows of integers: ``floor(SCALE * entry) + OFFSET``."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return (np.floor(flat * SCALE).astype(np.int64) + OFFSET).reshape(len(column), -1)


def usable(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector is there and has only finite entries. If lengths differ, those of
    the most frequent length stay (of equally frequent ones, the longest)."""
    entries = F.col(vector).cast("array<double>")
    sound = vectors.filter(F.col(vector).isNotNull() & (F.size(vector) > 0) & F.forall(
        entries, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    lengths = sound.groupBy(F.size(vector).alias("length")).agg(F.count("*").alias("n"))
    length = lengths.agg(F.max_by("length", F.struct("n", "length"))).first()[0]
    return sound.filter(F.size(vector) == F.lit(length or 0))


@dataclass
class Moments:
    """Exact moments of integer vectors: their number, sums, and covariance (divisor ``n``)."""

    n: int
    sums: list[int]
    covariance: np.ndarray


def _summed(vectors: DataFrame, vector: str, rows_of) -> dict[tuple[int, int], int]:
    """Sums over all vectors of ``rows_of(integers)``, a list of ``(i, j, value)`` arrays that is
    made once a task and block. Only one number for each ``i``, ``j`` reaches the driver."""
    ship_package(vectors.sparkSession)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = rows_of(_integers(batch.column(0).slice(at, ROWS_AT_ONCE)))
                total = part if total is None else total + part
        if total is not None:
            i, j = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                                              pa.array([str(v) for v in total.ravel()])], names=["i", "j", "v"])

    parts = vectors.select(vector).mapInArrow(add, "i int, j int, v string")
    sums = parts.groupBy("i", "j").agg(F.sum(F.col("v").cast("decimal(38,0)")).alias("v"))
    return {(r.i, r.j): int(r.v) for r in sums.collect()}


def moments(vectors: DataFrame, vector: str = "embedding") -> Moments | None:
    """Exact moments of the vectors, or None without any. Entries are centred on the rounded
    mean before they are multiplied, and the rest of the mean is taken off afterwards."""
    first = _summed(vectors, vector, lambda x: np.vstack([x.sum(axis=0), np.full(x.shape[1], len(x))]).astype(object))
    if not first:
        return None
    size = 1 + max(j for _, j in first)
    n, sums = first[1, 0], [first[0, j] for j in range(size)]
    centre = np.array([(2 * s + n) // (2 * n) for s in sums], dtype=np.int64)

    def products(x: np.ndarray) -> np.ndarray:
        x = x - centre
        if np.abs(x).max(initial=0) > EXACT_ENTRY:
            x = x.astype(object)
            return x.T @ x
        x = x.astype(np.float64)
        return (x.T @ x).astype(np.int64).astype(object)

    second = _summed(vectors, vector, products)
    rest = [s - n * int(c) for s, c in zip(sums, centre)]
    covariance = np.array([[(n * second[i, j] - rest[i] * rest[j]) / (n * n) for j in range(size)] for i in range(size)])
    return Moments(n, sums, covariance)


def _clusters(values: np.ndarray, gap: float) -> list[np.ndarray]:
    """Indices of eigenvalues that follow each other within ``gap``, two or more at a time."""
    order = np.argsort(values)
    parts = np.split(order, np.flatnonzero(np.diff(values[order]) > gap) + 1)
    return [p for p in parts if len(p) > 1]


def eigenvectors(matrix: np.ndarray, steps: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of a symmetric matrix, the largest first, and its eigenvectors as columns,
    to double precision.

    Starts from single precision. Each step measures how far the vectors are from being
    orthonormal and from making the matrix diagonal, and corrects them by both; this squares
    the error. The formula divides by differences of eigenvalues, so vectors whose eigenvalues
    are closer than the present error are first rotated by solving the matrix on their span.
    """
    a = matrix.astype(np.longdouble)
    size = float(np.linalg.norm(matrix))
    _, start = np.linalg.eigh((matrix / max(size, 1e-300)).astype(np.float32))
    x, identity = start.astype(np.longdouble), np.eye(len(a), dtype=np.longdouble)

    def measure() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        r, s = identity - x.T @ x, x.T @ a @ x
        return (r + r.T) / 2, (s + s.T) / 2, np.diag(s) / (1 - np.diag(r))

    before = np.inf
    for _ in range(steps):
        r, s, values = measure()
        error = 2 * float(np.linalg.norm((s - np.diag(values)).astype(float))) + 2 * size * float(np.linalg.norm(r.astype(float)))
        near = np.abs(values[None, :] - values[:, None]) <= error
        clusters = _clusters(values, error)
        for cluster in clusters:
            # On the cluster's span, less its mean value, small differences keep all their digits.
            span = x[:, cluster]
            small = span.T @ (a @ span - values[cluster].mean() * span)
            _, turn = np.linalg.eigh(((small + small.T) / 2).astype(np.float64))
            x[:, cluster] = span @ turn.astype(np.longdouble)
            near[np.ix_(cluster, cluster)] = False
        if clusters:
            r, s, values = measure()
        apart = values[None, :] - values[:, None]
        # Differences below the matrix's own rounding mean nothing; any basis will do there.
        near |= np.abs(apart) <= 1e-15 * size
        step = np.where(near, r / 2, (s + values[None, :] * r) / np.where(near, 1, apart))
        x = x + x @ step
        moved = float(np.abs(step).max(initial=0))
        if moved < 1e-17 or moved < 1e-6 and moved >= before / 2:
            break
        before = moved
    x = x + x @ measure()[0] / 2
    values = measure()[2]
    order = np.argsort(-values, kind="stable")
    return values[order].astype(np.float64), x[:, order].astype(np.float64)


def whiten(vectors: DataFrame, components: int = 8, vector: str = "embedding") -> tuple[DataFrame, np.ndarray]:
    """The usable rows with their whitened vector, and the share of the variance that each
    component explains.

    Adds ``whitened`` (array of doubles, one for each of the first ``components`` components, or
    as many as the vectors have entries) and ``deviation`` (long): the squared distance from the
    mean, times the squared number of rows, which is exact, or null if it exceeds a long.
    Components without any spread give 0. Rows without a usable vector are left out; so a table
    without any gives no rows. Equal vectors get equal results. Existing columns with the two
    names are replaced.
    """
    rows = usable(vectors, vector)
    found = moments(rows, vector)
    if found is None:
        empty = without(rows, ["whitened", "deviation"]).limit(0)
        return empty.withColumns({"whitened": F.array().cast("array<double>"), "deviation": F.lit(None).cast("long")}), np.empty(0)
    values, axes = eigenvectors(found.covariance)
    values, axes, total = values[:components], axes[:, :components], float(np.trace(found.covariance))
    spread = values > NO_SPREAD * total
    axes = np.where(spread, axes / np.sqrt(np.where(spread, values, 1)), 0)
    n, sums = found.n, found.sums

    def start():
        limit = np.iinfo(np.int64).max
        exact = np.array(sums, dtype=object)

        def compute(column):
            x = _integers(column)
            whole = x.astype(object) * n - exact
            moved = whole.astype(np.float64)
            squares = [int(d) if d <= limit else None for d in (whole * whole).sum(axis=1)]
            return list(moved / n @ axes), squares

        return compute

    return add_columns(rows, vector, "whitened array<double>, deviation long", start), values / total if total else values


def identity_error(whitened: DataFrame, components: int) -> float:
    """How far the covariance of column ``whitened`` is from the identity: the largest
    difference of an entry, measured on all rows."""
    if not components:
        return 0.0
    entries = [F.get("whitened", F.lit(i)) for i in range(components)]
    pairs = [(i, j) for i in range(components) for j in range(i + 1)]
    found = whitened.agg(*[F.covar_pop(entries[i], entries[j]) for i, j in pairs]).first()
    return max(abs((c or 0.0) - (i == j)) for (i, j), c in zip(pairs, found))
