"""Whitening of embeddings: uncorrelated components of variance one.

The covariance of all vectors is added up across tasks; only matrices of the
vectors' dimensions reach the driver, whatever the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscope.llm.eigen import eigenvectors
from spanscope.llm.totals import SCHEMA, add_up, partial


@dataclass
class Moments:
    """Number, sum, mean and covariance of vectors; the mean is ``centre + rest``, kept apart for its last digits.

    The sum is exact for whole numbers.
    """

    count: int
    total: np.ndarray
    centre: np.ndarray
    rest: np.ndarray
    covariance: np.ndarray


@dataclass
class Whitening:
    """Mean, eigenvalues and eigenvectors (as columns) to whiten with, and each component's share of the variance."""

    moments: Moments
    values: np.ndarray
    vectors: np.ndarray
    explained: np.ndarray


def usable(vectors: DataFrame, column: str, limit: float = float("inf")) -> DataFrame:
    """Rows whose vector has only finite entries below ``limit`` in size, and as many of them as most vectors have."""
    entries = F.transform(column, lambda x: x.cast("double"))
    broken = F.exists(entries, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) >= limit))
    found = vectors.where((F.size(column) > 0) & ~broken)
    usual = found.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return found.where(F.size(column) == (usual.length if usual else 0))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def moments(vectors: DataFrame, column: str) -> Moments | None:
    """Moments of the vectors in ``column``, which all have the same length; None without rows.

    Two passes: products are formed only after the mean is taken off. Whole
    numbers are centred at a whole number, which keeps their products exact.
    """
    vectors = vectors.select(column)
    whole = vectors.schema[column].dataType.elementType.typeName() in ("long", "integer", "short", "byte")

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = 0, 0
        for batch in batches:
            rows = _matrix(batch.column(0))
            count, total = count + len(rows), total + rows.sum(axis=0, dtype=np.int64 if whole else np.longdouble)
        if count:
            yield partial(count, total)

    found = add_up(vectors.mapInArrow(add, SCHEMA))
    if found is None:
        return None
    count, total = found
    centre = (total / count).astype(np.float64)
    centre = np.rint(centre) if whole else centre

    def multiply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, products = 0, 0
        for batch in batches:
            rows = _matrix(batch.column(0)) - centre
            total, products = total + rows.sum(axis=0, dtype=np.longdouble), products + (rows.T @ rows).astype(np.longdouble)
        if isinstance(total, np.ndarray):
            yield partial(total, products)

    rest, products = add_up(vectors.mapInArrow(multiply, SCHEMA))
    rest = rest / count
    return Moments(count, total, centre, rest.astype(np.float64), products / count - np.outer(rest, rest))


def fit(vectors: DataFrame, column: str, components: int) -> Whitening | None:
    """Learn the first ``components`` directions of greatest variance; fewer if the rest has none."""
    found = moments(vectors, column)
    if found is None:
        return None
    values, directions = eigenvectors(found.covariance)
    trace = float(np.trace(found.covariance))
    kept = np.flatnonzero(values[:components] > len(values) * np.finfo(float).eps * trace)
    return Whitening(found, values[kept], directions[:, kept], values[kept] / trace)


def whiten(vectors: DataFrame, column: str, whitening: Whitening) -> DataFrame:
    """``vectors`` with a column ``whitened`` of doubles, one per component of ``whitening``.

    A column of that name is replaced.
    """
    vectors = vectors.drop("whitened")
    scaled = whitening.vectors / np.sqrt(whitening.values)
    centre, rest = whitening.moments.centre, whitening.moments.rest

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (_matrix(batch.column(column)) - centre - rest) @ scaled
            ends = pa.array(np.arange(len(found) + 1) * found.shape[1], pa.int32())
            yield batch.append_column("whitened", pa.ListArray.from_arrays(ends, pa.array(found.ravel())))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in vectors.schema)
    return vectors.mapInArrow(project, f"{fields}, whitened array<double>")
