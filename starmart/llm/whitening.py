"""Whiten embedding vectors: uncorrelated components of unit variance.

Entries are rounded down to a grid of 1/64, so equal vectors are recognised exactly. The
distinct grid vectors are centred and made orthogonal by shifted CholeskyQR: each pass sums
one small product matrix over all tasks, takes its triangular factor, and solves the rows
against it. The composed factors have the singular values and directions of the whole table,
without ever squaring its condition number. Only matrices of dimension x dimension reach Spark's driver.

Vectors that are NULL or hold a NULL, NaN or infinite entry are left out, and so are vectors
of another length than most. Repeated vectors count once in the statistics, yet every row is
whitened. Grid values are held to +-2**40. Directions without variance are no components, so
equal vectors, one vector or an empty table give no rows. ``deviation`` is NULL where it
exceeds a long.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import stored

STEPS = 64
ORIGIN = 1_000_000
LIMIT = 2.0**40
COMPONENTS = 16
PASSES = 2  # shifted passes before the last factor
NO_VARIANCE = 1e-12  # of the largest singular value


def rows_of_size(lists: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and entries of the lists of one length; NULL entries become NaN."""
    sizes = pc.fill_null(pc.list_value_length(lists), -1).to_numpy(zero_copy_only=False)
    places = np.flatnonzero(sizes == size) if size else np.zeros(0, dtype=np.int64)
    entries = lists.take(pa.array(places)).flatten().to_numpy(zero_copy_only=False)
    return places, entries.reshape(len(places), size)


def on_grid(lists: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and grid vectors of the usable vectors of one length."""
    places, entries = rows_of_size(lists, size)
    entries = entries.astype(np.float64)
    usable = np.isfinite(entries).all(axis=1)
    grid = np.clip(np.floor(STEPS * entries[usable]), -LIMIT, LIMIT).astype(np.int64) + ORIGIN
    return places[usable], grid


def as_lists(rows: np.ndarray) -> pa.Array:
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))


def usual_size(vectors: DataFrame, column: str) -> int:
    """The most frequent vector length, the larger one of equals; 0 without vectors."""
    sizes = vectors.where(F.size(column) > 0).groupBy(F.size(column).alias("size")).count()
    most = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    return most["size"] if most else 0


def distinct_vectors(vectors: DataFrame, column: str, size: int) -> DataFrame:
    """Every different grid vector once."""

    def grid(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([as_lists(on_grid(batch.column(0), size)[1])], ["grid"])

    return stored(vectors.select(column).mapInArrow(grid, "grid array<long>").distinct(), "distinct-vectors")


def column_sums(fit: DataFrame, size: int) -> tuple[int, np.ndarray]:
    """Number of vectors and exact sum of each of their dimensions."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size + 1, dtype=np.int64)
        for batch in batches:
            grid = rows_of_size(batch.column(0), size)[1]
            sums += np.append(grid.sum(axis=0), len(grid))
        yield pa.RecordBatch.from_pydict({"place": np.arange(size + 1, dtype=np.int32), "part": sums})

    rows = fit.mapInArrow(add, "place int, part long").groupBy("place").agg(F.sum("part").alias("total")).collect()
    sums = np.zeros(size + 1, dtype=np.int64)
    for row in rows:
        sums[row["place"]] = row["total"]
    return int(sums[-1]), sums[:-1]


def product(fit: DataFrame, mean: np.ndarray, turn: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Rows' transposed product with themselves, over all centred rows after ``turn``."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width, width))
        for batch in batches:
            rows = turn(rows_of_size(batch.column(0), len(mean))[1] - mean)
            sums += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width, dtype=np.int32)), as_lists(sums)], ["place", "part"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for place, part in zip(batch.column(0).to_pylist(), rows_of_size(batch.column(1), width)[1]):
                sums[place] = sums.get(place, 0) + part
        if sums:
            yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), as_lists(np.array(list(sums.values())))], ["place", "part"])

    schema = "place int, part array<double>"
    total = np.zeros((width, width))
    for row in fit.mapInArrow(multiply, schema).repartition("place").mapInArrow(add, schema).collect():
        total[row["place"]] = row["part"]
    return total


def shifted_factor(gram: np.ndarray) -> np.ndarray:
    """Upper triangular R with R'R = gram + a shift just above its rounding error."""
    size = len(gram)
    shift = 11 * size * (size + 1) * np.finfo(float).eps * np.linalg.norm(gram, 2)
    return np.linalg.cholesky(gram + shift * np.eye(size)).T


def whole_factor(gram: np.ndarray) -> np.ndarray:
    """Upper triangular R with R'R = gram, also where gram has no inverse."""
    values, vectors = np.linalg.eigh(gram)
    return np.linalg.qr(np.sqrt(np.maximum(values, 0))[:, None] * vectors.T, mode="r")


def triangular_factor(fit: DataFrame, mean: np.ndarray) -> np.ndarray:
    """R of the QR factorisation of all centred rows, by repeated orthogonalisation."""
    size = len(mean)
    whole = np.eye(size)
    for step in range(PASSES + 1):
        gram = product(fit, mean, lambda rows, factor=whole: np.linalg.solve(factor.T, rows.T).T, size)
        if not gram.any():
            return gram
        whole = (shifted_factor(gram) if step < PASSES else whole_factor(gram)) @ whole
    return whole


def whiten(vectors: DataFrame, key: str = "vec_id", column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component, the component of largest variance first.

    Columns: the key, component, n (distinct vectors), deviation (exact squared distance of n times
    the grid vector from the sums), whitened, explained (share of all variance) and identity_error
    (how far the covariance of the whitened distinct vectors is from the identity).
    """
    kind = vectors.schema[key].dataType.simpleString()
    schema = (
        f"`{key}` {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    )
    empty = vectors.sparkSession.createDataFrame([], schema)
    size = usual_size(vectors, column)
    if not size:
        return empty
    fit = distinct_vectors(vectors, column, size)
    n, sums = column_sums(fit, size)
    if not n:
        return empty
    mean = sums / n
    _, deviations, directions = np.linalg.svd(triangular_factor(fit, mean))
    kept = int(np.count_nonzero(deviations[:components] > NO_VARIANCE * deviations[0]))
    if not kept:
        return empty
    explained = deviations[:kept] ** 2 / np.sum(deviations**2)
    weights = directions[:kept].T * (np.sqrt(n) / deviations[:kept])
    error = float(np.abs(product(fit, mean, lambda rows: rows @ weights, kept) / n - np.eye(kept)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, grid = on_grid(batch.column(1), size)
            apart = n * grid - sums  # wraps around and back: exact wherever the result fits
            fits = np.sum(apart.astype(np.float64) ** 2, axis=1) < 2.0**63
            rows = len(places)
            yield pa.RecordBatch.from_pydict(
                {
                    key: batch.column(0).take(pa.array(np.repeat(places, kept))),
                    "component": np.tile(np.arange(1, kept + 1, dtype=np.int32), rows),
                    "n": np.full(rows * kept, n),
                    "deviation": pa.array(np.repeat(np.sum(apart * apart, axis=1), kept), mask=np.repeat(~fits, kept)),
                    "whitened": ((grid - mean) @ weights).ravel(),
                    "explained": np.tile(explained, rows),
                    "identity_error": np.full(rows * kept, error),
                }
            )

    return vectors.select(key, column).mapInArrow(project, schema)
