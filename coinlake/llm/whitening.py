"""Whitening of embeddings with eigenvectors refined in mixed precision.

Vectors are laid on an integer grid first, so that counts, sums and products
are whole numbers: their totals are exact and do not depend on how rows are
spread over tasks. Spark makes two passes for the fit, one for the sums and
one for the products of the centred vectors; each task sends one row for each
pair of dimensions. The driver then holds one square matrix, whose size
depends on the dimensions alone.

Its eigenvectors start as those of a 32-bit solver. Ogita and Aishima's
iteration, which needs matrix products only, carries them on in extended
precision; each round doubles the correct digits. Where eigenvalues lie too
close for that correction, the vectors of the cluster span the right space
but mix with one another, so the matrix is projected on them, and the small
problem is solved and rotated back.

Results for odd rows: vectors that are NULL or empty, hold NULL or non-finite
entries or entries beyond the grid, or have another length than most (the
longer on a tie) take no part. Components without variance are left out, so
constant or single vectors give no rows. Rows repeated whole count and are
returned each, and an empty table gives an empty result. Other columns may
have any names, as only the two that are named are read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlake.sources.tables import read_table

# The integer grid: an entry c becomes floor(SCALE * c) + SHIFT.
SCALE = 1024
SHIFT = 100_000
#: Entries from here on, on the grid, count as out of range.
GRID_LIMIT = 2.0**40

COMPONENTS = 8
#: Components with a smaller share of the whole variance count as having none.
MIN_SHARE = 1e-13
ROUNDS = 12
EXTENDED = np.longdouble
#: Totals travel in two parts, as one 64-bit number may be too short.
HALF = EXTENDED(2**32)


@dataclass(frozen=True)
class Whitening:
    """A fitted transformation: exact totals on the grid, and components by falling eigenvalue."""

    n: int
    sums: tuple[int, ...]
    components: np.ndarray  # one row each
    eigenvalues: np.ndarray
    trace: float


# Eigenvectors ---------------------------------------------------------------


def _clusters(values: np.ndarray, gap: float) -> Iterator[slice]:
    """Runs of two or more ascending values, each within ``gap`` of the next."""
    first = 0
    for i in range(1, len(values) + 1):
        if i == len(values) or values[i] - values[i - 1] > gap:
            if i - first > 1:
                yield slice(first, i)
            first = i


def _solve_cluster(matrix: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """The eigenvectors of ``matrix`` within the space that these nearly orthonormal ones span."""
    shift = (vectors[:, 0] @ matrix @ vectors[:, 0]) / (vectors[:, 0] @ vectors[:, 0])
    # Without the common part of the eigenvalues, 64 bits tell their small differences apart.
    small = vectors.T @ (matrix @ vectors - shift * vectors)
    return vectors @ np.linalg.eigh(((small + small.T) / 2).astype(float))[1].astype(EXTENDED)


def refined_eigenvectors(matrix: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Ascending eigenvalues and the eigenvectors (columns) of a symmetric matrix, in extended precision."""
    a = matrix.astype(EXTENDED)
    scale = np.abs(a).max(initial=0) or EXTENDED(1)
    a = a / scale
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(EXTENDED)
    identity = np.eye(len(a), dtype=EXTENDED)
    norm = np.linalg.norm(a.astype(float), 2)
    precision = 16 * np.finfo(EXTENDED).eps * len(a)
    for _ in range(rounds):
        r = identity - x.T @ x
        s = x.T @ (a @ x)
        values = np.diag(s) / (1 - np.diag(r))
        order = np.argsort(values)
        values, x, r, s = values[order], x[:, order], r[np.ix_(order, order)], s[np.ix_(order, order)]
        gap = 2 * (np.linalg.norm((s - np.diag(values)).astype(float), 2) + norm * np.linalg.norm(r.astype(float), 2))
        gap = max(gap, precision)
        distance = values[None, :] - values[:, None]
        apart = np.abs(distance) > gap
        change = np.where(apart, (s + values[None, :] * r) / np.where(apart, distance, 1), r / 2)
        x = x + x @ change
        for cluster in _clusters(values, gap):
            x[:, cluster] = _solve_cluster(a, x[:, cluster])
        if np.abs(change).max(initial=0) < precision:
            break
    x = x + x @ (identity - x.T @ x) / 2
    values = np.einsum("ij,ij->j", x, a @ x) / np.einsum("ij,ij->j", x, x)
    order = np.argsort(values)
    return values[order] * scale, x[:, order] / np.sqrt(np.einsum("ij,ij->j", x, x))[order]


# Passes over the vectors -----------------------------------------------------


def usable_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``id`` and ``x`` (the vector on the grid, as long) of every row that takes part."""
    low, high = F.lit(-GRID_LIMIT), F.lit(GRID_LIMIT)
    scaled = F.transform(vector_col, lambda c: F.floor(c.cast("double") * SCALE))
    # NaN sorts above every number, so the two comparisons also rule out non-finite entries.
    fits: Column = F.forall(vector_col, lambda c: F.coalesce((c.cast("double") * SCALE > low) & (c.cast("double") * SCALE < high), F.lit(False)))
    rows = vectors.where(F.col(vector_col).isNotNull() & (F.size(vector_col) > 0) & fits)
    lengths = rows.groupBy(F.size(vector_col).alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    rows = rows.where(F.size(vector_col) == (lengths["d"] if lengths else 0))
    return rows.select(F.col(id_col).alias("id"), F.transform(scaled, lambda c: c.cast("long") + SHIFT).alias("x"))


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _added_up(rows: DataFrame, entries: Callable[[pa.RecordBatch], np.ndarray]) -> list[int]:
    """Totals of the whole numbers that ``entries`` makes of each batch, exact and in order.

    A task adds up its own batches and sends one row for each entry.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(entries(batch).astype(EXTENDED) for batch in batches if batch.num_rows)
        if not np.ndim(total):  # a task without rows
            return
        high = np.floor(total / HALF)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(len(total))), pa.array(high.astype(np.int64)), pa.array((total - high * HALF).astype(np.int64))], ["entry", "high", "low"]
        )

    parts = rows.mapInArrow(run, "entry long, high long, low long").groupBy("entry").agg(F.sum("high"), F.sum("low"))
    return [high * int(HALF) + low for _, high, low in sorted(parts.collect())]  # one row for each entry


def fit_whitening(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The transformation of ``usable_vectors``; none when there is no row."""
    dims = rows.select(F.size("x")).head()
    if dims is None:
        return None
    dims = dims[0]
    left, right = np.triu_indices(dims)
    *sums, n = _added_up(rows.select("x"), lambda batch: np.append(_matrix(batch.column(0), dims).sum(axis=0), batch.num_rows))
    # Around whole numbers the centred entries stay small and exact; what the rounding left out is taken off afterwards.
    centre = np.array([(2 * s + n) // (2 * n) for s in sums])

    def products(batch: pa.RecordBatch) -> np.ndarray:
        y = (_matrix(batch.column(0), dims) - centre).astype(float)
        return (y.T @ y)[left, right]

    covariance = np.zeros((dims, dims), EXTENDED)
    for i, j, total in zip(left, right, _added_up(rows.select("x"), products)):
        rest = (sums[i] - n * int(centre[i])) * (sums[j] - n * int(centre[j]))
        covariance[i, j] = covariance[j, i] = EXTENDED(str(n * total - rest)) / EXTENDED(str(n * n))
    values, vectors = refined_eigenvectors(covariance)
    trace = np.trace(covariance)
    best = [i for i in range(dims - 1, -1, -1) if values[i] > MIN_SHARE * trace][:components]
    return Whitening(n, tuple(sums), vectors[:, best].T.astype(float), values[best].astype(float), float(trace))


def whiten(rows: DataFrame, model: Whitening) -> DataFrame:
    """``id``, ``deviation`` and ``whitened`` (one entry for each component) of ``usable_vectors``.

    ``deviation`` is the exact sum of (n * x - sum) squared over the
    dimensions; it is NULL where that exceeds 64 bits.
    """
    n, dims = model.n, len(model.sums)
    whole = [s // n for s in model.sums]
    centre, left = np.array(whole), np.array([s - n * w for s, w in zip(model.sums, whole)])
    weights = model.components / np.sqrt(model.eigenvalues)[:, None]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            y = _matrix(batch.column(1), dims) - centre
            about = ((y.astype(float) * n - left) ** 2).sum(axis=1)
            fits = about < 2.0**62
            deviation = np.where(fits, ((y * n - left) ** 2).sum(axis=1), 0)
            whitened = (y - left / n) @ weights.T
            offsets = np.arange(0, whitened.size + 1, len(weights), dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(deviation, mask=~fits), pa.ListArray.from_arrays(offsets, pa.array(whitened.ravel()))], ["id", "deviation", "whitened"]
            )

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame, model: Whitening) -> float:
    """How far the measured covariance of whitened rows is from the identity, at its worst entry."""
    size = len(model.eigenvalues)
    at = [F.get("whitened", F.lit(i)) for i in range(size)]
    pairs = [(i, j) for i in range(size) for j in range(i, size)]
    found = whitened.agg(*(F.avg(x) for x in at), *(F.avg(at[i] * at[j]) for i, j in pairs)).first()
    return max(abs(found[size + k] - found[i] * found[j] - (i == j)) for k, (i, j) in enumerate(pairs))


RESULT = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding on the strongest components, with the fit's own measures."""
    rows = usable_vectors(read_table(spark, root, "embeddings"))
    model = fit_whitening(rows)
    if model is None or not len(model.eigenvalues):
        return spark.createDataFrame([], RESULT)
    whitened = whiten(rows, model)
    error = identity_error(whitened, model)
    explained = F.array(*(F.lit(float(e / model.trace)) for e in model.eigenvalues))
    return whitened.select("id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        F.col("id").alias("vec_id"),
        (F.col("place") + 1).alias("component"),
        F.lit(model.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
