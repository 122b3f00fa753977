"""Whitening: turn vectors so that their leading directions are uncorrelated and equally wide.

Entries are first rounded to whole numbers, so sums over any number of rows are exact. Blocks of centred rows are
reduced by QR factorisation to one small triangle, whose singular values and vectors are those of all rows: the
covariance itself, whose rounding would hide weak directions, is never formed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightledger.llm.bidiagonal import EPS, right_singular
from nightledger.llm.tables import written
from nightledger.llm.vectors import usable_vectors, vector_length

SCALE, SHIFT = 64, 1_000_000
COMPONENTS = 16
# Entries beyond this can't be held as whole numbers of 64 bits.
LARGEST = 2.0 ** 55
BLOCK = 4096
# Tasks in which the triangles of all blocks first meet; the few that leave them meet in one.
GATHERED = 64
LONG = 1 << 63


@dataclass
class Whitening:
    """``count`` distinct whole-number vectors with their ``sums``; ``directions`` holds a column per component,
    already divided by the component's standard deviation; ``explained`` is each one's share of all variance."""

    length: int
    count: int
    sums: list[int]
    directions: np.ndarray
    explained: np.ndarray


def whole_numbers(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors and their entries as whole numbers."""
    at, entries = usable_vectors(column, length)
    fits = (np.abs(entries) < LARGEST).all(axis=1)
    return at[fits], np.floor(entries[fits] * SCALE).astype(np.int64) + SHIFT


def scaled_offsets(x: np.ndarray, count: int, sums: list[int]) -> np.ndarray:
    """count * x - sums, exactly: in 64 bits where all results fit, else as Python's unbounded integers."""
    base = [s // count for s in sums]
    rest = [s - b * count for s, b in zip(sums, base)]
    near = x - np.array(base, np.int64)
    if count * (int(np.abs(near).max(initial=0)) + 1) < LONG:
        return near * count - np.array(rest, np.int64)
    return near.astype(object) * count - np.array(rest, object)


def squared_length(offsets: np.ndarray) -> list[int | None]:
    """Exact sum of squares per row; None where it needs more than 64 bits."""
    if offsets.shape[1] * int(np.abs(offsets).max(initial=0)) ** 2 < LONG:
        return (offsets.astype(np.int64) ** 2).sum(axis=1).tolist()
    exact = (offsets.astype(object) ** 2).sum(axis=1)
    return [int(total) if total < LONG else None for total in exact]


def _matrices(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[np.ndarray]:
    for batch in batches:
        for begin in range(0, batch.num_rows, BLOCK):
            yield batch.column(0).slice(begin, BLOCK).flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def _triangles(matrices: Iterator[np.ndarray], length: int) -> Iterator[pa.RecordBatch]:
    """The triangle R of all given rows, as rows of its own."""
    r = np.zeros((0, length))
    for block in matrices:
        r = np.linalg.qr(np.vstack([r, block]), mode="r")
    yield pa.RecordBatch.from_arrays([pa.array(list(r), pa.list_(pa.float64()))], names=["r"])


def _exact_sums(fit: DataFrame, length: int) -> tuple[int, list[int]]:
    def add(batches):
        for x in _matrices(batches, length):
            # two halves, so that no sum over a block leaves 64 bits
            yield pa.RecordBatch.from_arrays([pa.array(range(length), pa.int32()), pa.array([len(x)] * length, pa.int64()),
                                              pa.array((x >> 31).sum(axis=0)), pa.array((x & (1 << 31) - 1).sum(axis=0))],
                                             names=["place", "n", "high", "low"])

    parts = fit.mapInArrow(add, "place int, n long, high long, low long").groupBy("place").agg(
        F.sum("n").alias("n"), *[F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ("high", "low")])
    rows = sorted(parts.collect())
    return (rows[0]["n"], [(int(r["high"]) << 31) + int(r["low"]) for r in rows]) if rows else (0, [])


def _triangle(fit: DataFrame, length: int, centred: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    own = fit.mapInArrow(lambda batches: _triangles((centred(x) for x in _matrices(batches, length)), length), "r array<double>")
    for tasks in (GATHERED, 1):
        own = own.repartition(tasks).mapInArrow(lambda batches: _triangles(_matrices(batches, length), length), "r array<double>")
    rows = np.array([row["r"] for row in own.collect()]).reshape(-1, length)
    return np.vstack([rows, np.zeros((length - len(rows), length))])


def distinct_vectors(rows: DataFrame, length: int) -> DataFrame:
    """Written table of the distinct whole-number vectors ``x``."""
    def convert(batches):
        for batch in batches:
            _, x = whole_numbers(batch.column(0), length)
            yield pa.RecordBatch.from_arrays([pa.array(list(x), pa.list_(pa.int64()))], names=["x"])

    return written(rows.select("embedding").mapInArrow(convert, "x array<bigint>").distinct(), "whitening-fit")


def fit_whitening(fit: DataFrame, length: int, components: int = COMPONENTS) -> Whitening:
    """Find the leading components of the distinct vectors ``fit``; directions without any variance are left out."""
    count, sums = _exact_sums(fit, length)
    if not count:
        return Whitening(length, 0, [0] * length, np.zeros((length, 0)), np.zeros(0))
    r = _triangle(fit, length, lambda x: scaled_offsets(x, count, sums).astype(np.float64) / count)
    total = float((r ** 2).sum())
    if not total:
        return Whitening(length, count, sums, np.zeros((length, 0)), np.zeros(0))
    values, vectors = right_singular(r, min(components, length))
    kept = int((values[:components] > max(count, length) * EPS * values[0]).sum())
    return Whitening(length, count, sums, vectors[:, :kept] / (values[:kept] / np.sqrt(count)), values[:kept] ** 2 / total)


def identity_error(fit: DataFrame, model: Whitening) -> float:
    """Largest absolute entry of the whitened vectors' covariance minus the identity."""
    size = model.directions.shape[1]
    if not size:
        return 0.0

    def products(batches):
        total = np.zeros((size, size))
        for x in _matrices(batches, model.length):
            y = scaled_offsets(x, model.count, model.sums).astype(np.float64) / model.count @ model.directions
            total += y.T @ y
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], names=["cell", "value"])

    cells = fit.mapInArrow(products, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).collect()
    covariance = np.array([value for _, value in sorted(cells)]).reshape(size, size) / model.count
    return float(np.abs(covariance - np.eye(size)).max())


def whiten(rows: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """A row per vector and component, for the columns vec_id and embedding of ``rows``.

    Columns: vec_id, component (from 1, widest first), n (distinct vectors), deviation (see ``squared_length``; of
    the vector times n, minus all vectors' sum), whitened (the vector's place along the component, in standard
    deviations), explained (the component's share of all variance) and identity_error.

    Left out are vectors that are null or empty, hold a null, non-finite or over-large entry, or differ in length
    from most others. Repeated vectors count once when components are sought, but each row gets its result. If
    all vectors are equal, or the table is empty, there is no component and the result is empty.
    """
    length = vector_length(rows)
    fit = distinct_vectors(rows, length)
    model = fit_whitening(fit, length, components)
    error, size = identity_error(fit, model), model.directions.shape[1]
    schema = ("vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")

    def project(batches):
        for batch in batches:
            for begin in range(0, batch.num_rows if size else 0, BLOCK):
                part = batch.slice(begin, BLOCK)
                at, x = whole_numbers(part.column(1), length)
                offsets = scaled_offsets(x, model.count, model.sums)
                whitened = offsets.astype(np.float64) / model.count @ model.directions
                repeated = np.repeat(np.arange(len(x)), size)
                yield pa.RecordBatch.from_arrays([
                    part.column(0).cast(pa.int64()).take(pa.array(at[repeated])), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(repeated), model.count)), pa.array(squared_length(offsets), pa.int64()).take(pa.array(repeated)),
                    pa.array(whitened.ravel()), pa.array(np.tile(model.explained, len(x))), pa.array(np.full(len(repeated), error))],
                    names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.select("vec_id", "embedding").mapInArrow(project, schema)
