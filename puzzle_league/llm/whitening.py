"""Whitening of embeddings: uncorrelated components of unit variance.

Vectors are read on a fixed grid, as whole numbers, so sums and covariances are exact however
Spark divides the work. The covariance of the distinct vectors is small and goes to the driver.
Its eigenvectors are first computed in single precision, which is fast, and then corrected by a
few matrix products in extended precision (Ogita and Aishima's refinement). Eigenvectors whose
eigenvalues lie too close together for that are turned among themselves by a small solve.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from puzzle_league.llm.vectors import matrices
from puzzle_league.sources.storage import materialize

GRID = 64
COMPONENTS = 16
ROUNDS = 12
LARGEST_CELL = 2**47
_WIDTHS = (np.int8, np.int16, np.int32, np.int64)


def grid_cells(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """`matrices` as whole numbers floor(64 * component). Components of 2**41 or more count as not
    finite."""
    for rows, matrix in matrices(column):
        cells = np.floor(GRID * matrix)
        small = (np.abs(cells) < LARGEST_CELL).all(axis=1)
        if small.any():
            yield rows[small], cells[small].astype(np.int64)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector's cells as bytes, in the narrowest whole numbers that hold them."""
    for batch in batches:
        for _, cells in grid_cells(batch.column("embedding")):
            largest = np.maximum(cells.max(axis=1), -1 - cells.min(axis=1))
            width = np.searchsorted([np.iinfo(w).max for w in _WIDTHS], largest)
            for number in np.unique(width).tolist():
                own = cells[width == number].astype(_WIDTHS[number])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(own), own.shape[1], dtype=np.int32)), pa.array([row.tobytes() for row in own], pa.binary())],
                    names=["dim", "cells"])


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        packed: dict[tuple[int, int], list[bytes]] = {}
        for dim, cells in zip(batch.column("dim").to_pylist(), batch.column("cells").to_pylist(), strict=True):
            packed.setdefault((dim, len(cells) // dim), []).append(cells)
        for (dim, size), own in packed.items():
            yield np.frombuffer(b"".join(own), dtype=f"<i{size}").reshape(-1, dim).astype(np.int64)


def _rows(sums: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Matrices by dimension, a row each for every row they have."""
    for dim, matrix in sums.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(matrix), dim, dtype=np.int32)), pa.array(np.arange(len(matrix), dtype=np.int32)),
             pa.array(list(matrix), pa.list_(pa.from_numpy_dtype(matrix.dtype)))], names=["dim", "i", "sums"])


def _add(sums: dict[int, np.ndarray], dim: int, matrix: np.ndarray) -> None:
    sums[dim] = sums[dim] + matrix if dim in sums else matrix


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per dimension, the number of vectors followed by the sums of their cells."""
    sums: dict[int, np.ndarray] = {}
    for cells in _unpacked(batches):
        _add(sums, cells.shape[1], np.concatenate([[len(cells)], cells.sum(axis=0)])[None, :])
    yield from _rows(sums)


def _products(batches: Iterator[pa.RecordBatch], centres: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for cells in _unpacked(batches):
        away = (cells - centres[cells.shape[1]]).astype(np.float64)
        _add(sums, cells.shape[1], away.T @ away)
    yield from _rows(sums)


def _add_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row of all tasks' matrices added up, a batch at a time."""
    total = None
    for batch in batches:
        sums = batch.column("sums").flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1).sum(axis=0)
        total = sums if total is None else total + sums
        first = batch.slice(0, 1)
    yield first.set_column(2, "sums", pa.array([total], first.column("sums").type))


def _summed(parts: DataFrame) -> dict[int, np.ndarray]:
    """The sum of all tasks' matrices (dim, i, sums), added up in Spark row by row; dim x dim
    numbers reach the driver."""
    rows: dict[int, list[np.ndarray]] = {}
    added = parts.groupBy("dim", "i").applyInArrow(_add_rows, parts.schema).toArrow().sort_by([("dim", "ascending"), ("i", "ascending")])
    for dim, sums in zip(added.column("dim").to_pylist(), added.column("sums"), strict=True):
        rows.setdefault(dim, []).append(sums.values.to_numpy())
    return {dim: np.array(own) for dim, own in rows.items()}


def _clusters(close: np.ndarray) -> list[slice]:
    """Runs of two or more neighbours whose eigenvalues are too close to tell apart."""
    cuts = [0, *(np.flatnonzero(~np.diagonal(close, 1)) + 1).tolist(), len(close)]
    return [slice(a, b) for a, b in zip(cuts, cuts[1:], strict=False) if b - a > 1]


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors of a symmetric matrix, right to double precision.

    Each round measures how far the vectors are from orthogonal and from making the matrix
    diagonal, and corrects both to first order, which squares the error. Pairs with eigenvalues
    closer than the error itself are only made orthogonal; the matrix within such a cluster,
    less the cluster's mean, is then solved on its own."""
    matrix = np.asarray(matrix, dtype=np.longdouble)
    scale = np.abs(matrix).max(initial=0) or np.longdouble(1)
    matrix = matrix / scale
    one = np.eye(len(matrix), dtype=np.longdouble)
    vectors = np.linalg.eigh(matrix.astype(np.float32))[1][:, ::-1].astype(np.longdouble)
    size = np.sqrt((matrix**2).sum())
    enough = 4 * len(matrix) * np.finfo(np.longdouble).eps * size
    for _ in range(ROUNDS):
        skew = one - vectors.T @ vectors
        image = vectors.T @ matrix @ vectors
        values = np.diagonal(image) / (1 - np.diagonal(skew))
        error = 2 * (np.sqrt(((image - np.diag(values)) ** 2).sum()) + size * np.sqrt((skew**2).sum()))
        gap = values[None, :] - values[:, None]
        close = np.abs(gap) <= error
        step = np.where(close, skew / 2, (image + values * skew) / np.where(close, 1, gap))
        vectors = vectors + vectors @ step
        for own in _clusters(close):
            part = vectors[:, own]
            inner = part.T @ (matrix @ part - values[own].mean() * part)
            width = np.abs(inner).max() or np.longdouble(1)
            turned = np.linalg.eigh(((inner + inner.T) / (2 * width)).astype(np.float64))[1][:, ::-1]
            vectors[:, own] = part @ turned.astype(np.longdouble)
        if error <= enough:
            break
    for _ in range(2):  # rounding turns vectors of nearly equal eigenvalues a little each round
        vectors = vectors + vectors @ (one - vectors.T @ vectors) / 2
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors) / (vectors**2).sum(axis=0)
    order = np.argsort(-values, kind="stable")
    vectors = vectors[:, order] / np.sqrt((vectors[:, order] ** 2).sum(axis=0))
    return (values[order] * scale).astype(np.float64), vectors.astype(np.float64)


@dataclass
class Whitening:
    """A fitted whitening for vectors of one dimension, as seen on the grid: the number of distinct
    vectors, the sums of their cells, and per component the share of the variance it explains and
    the factors that make it from a centred vector. Factors are NaN where there is no variance."""

    n: int
    sums: np.ndarray
    explained: np.ndarray
    factors: np.ndarray
    identity_error: float = float("nan")

    def away(self, cells: np.ndarray) -> np.ndarray:
        """n times the distance from the mean, as exact whole numbers."""
        return self.n * cells - self.sums

    def whiten(self, cells: np.ndarray) -> np.ndarray:
        return (self.away(cells) / self.n) @ self.factors


def _fitted(totals: np.ndarray, centre: np.ndarray, products: np.ndarray, components: int) -> Whitening:
    n, sums = int(totals[0]), totals[1:]
    rest = (sums - n * centre).astype(np.longdouble)
    covariance = (products.astype(np.longdouble) - np.outer(rest, rest) / n) / n
    values, vectors = eigenvectors(covariance)
    trace = float(np.trace(covariance))
    values, vectors = values[:components], vectors[:, :components]
    flat = values <= 1e-15 * trace
    scales = np.sqrt(np.where(flat, np.nan, values))
    return Whitening(n, sums, values / trace if trace else values * np.nan, vectors / scales)


def _spread(batches: Iterator[pa.RecordBatch], models: dict[int, Whitening]) -> Iterator[pa.RecordBatch]:
    """Per dimension, sums of whitened vectors (first row) and of their products."""
    sums: dict[int, np.ndarray] = {}
    for cells in _unpacked(batches):
        own = models[cells.shape[1]].whiten(cells)
        _add(sums, cells.shape[1], np.concatenate([own.sum(axis=0)[None, :], own.T @ own]))
    yield from _rows(sums)


def fit(vectors: DataFrame, components: int = COMPONENTS) -> dict[int, Whitening]:
    """A whitening for each dimension among `vectors` (embedding), fitted on every distinct vector
    once. Each also states its identity_error: how far the covariance of the whitened vectors is
    from the identity, in its worst entry."""
    spark = vectors.sparkSession
    distinct = materialize(vectors.select("embedding").mapInArrow(_packed, "dim int, cells binary").distinct())
    totals = {dim: own[0] for dim, own in _summed(distinct.mapInArrow(_totals, "dim int, i int, sums array<bigint>")).items()}
    centres = {dim: np.rint(own[1:] / own[0]).astype(np.int64) for dim, own in totals.items()}
    shape = "dim int, i int, sums array<double>"
    products = _summed(distinct.mapInArrow(lambda b: _products(b, centres), shape))
    models = {dim: _fitted(own, centres[dim], products[dim], components) for dim, own in totals.items()}
    shared = spark.sparkContext.broadcast(models)
    for dim, (mean, *spread) in _summed(distinct.mapInArrow(lambda b: _spread(b, shared.value), shape)).items():
        n = models[dim].n
        off = np.array(spread) / n - np.outer(mean, mean) / n**2 - np.eye(len(mean))
        models[dim].identity_error = float(np.nanmax(np.abs(off))) if np.isfinite(off).any() else float("nan")
    return models


def _squares(away: np.ndarray) -> list[int]:
    """The exact sum of squares of every row, from halves of 31 bits that cannot overflow."""
    high, low = away >> 31, away & (2**31 - 1)
    parts = [(a * b).sum(axis=1, dtype=np.int64).tolist() for a, b in ((high, high), (high, low), (low >> 16, low), (low & 0xFFFF, low))]
    return [(a << 62) + (b << 32) + (c << 16) + d for a, b, c, d in zip(*parts, strict=True)]


def _whitened(batches: Iterator[pa.RecordBatch], models: dict[int, Whitening]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, cells in grid_cells(batch.column("embedding")):
            model = models[cells.shape[1]]
            k = len(model.explained)
            flat = lambda values: pa.array(values.ravel(), pa.float64(), from_pandas=True)
            deviation = pa.array(_squares(model.away(cells)), pa.decimal128(38, 0))
            each = pa.array(np.repeat(np.arange(len(rows)), k))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(np.repeat(rows, k))),
                 pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(rows))),
                 pa.array(np.full(len(rows) * k, model.n)), deviation.take(each), flat(model.whiten(cells)),
                 flat(np.tile(model.explained, len(rows))), flat(np.full(len(rows) * k, model.identity_error))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])


def whiten(vectors: DataFrame, models: dict[int, Whitening]) -> DataFrame:
    """Per row of `vectors` (vec_id, embedding) and component, numbered from 1 by falling variance:
    the `whitened` value, with the fit's n, its share of variance `explained` and identity_error.
    `deviation` is the exact sum of squares of n * cell - sum over all dimensions.

    Vectors that are null, empty or hold a null or non-finite component give no rows. Repeated
    rows give rows each, though the fit counts them once. Components without variance are null.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(models)
    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "embedding").mapInArrow(
        lambda b: _whitened(b, shared.value), f"vec_id {kind}, component int, n bigint, deviation decimal(38,0), "
        "whitened double, explained double, identity_error double")


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first sixteen whitened components of every vector."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return whiten(vectors, fit(vectors)).withColumn("deviation", F.col("deviation").cast("bigint"))
