"""Sums over all tasks, added up in several levels."""

from __future__ import annotations

import pickle

import pyarrow as pa
from pyspark.sql import DataFrame

SCHEMA = "parts binary"


def partial(*arrays) -> pa.RecordBatch:
    """One task's share of a sum, as a row of a column ``parts``."""
    return pa.RecordBatch.from_pydict({"parts": pa.array([pickle.dumps(arrays)], pa.binary())})


def add_up(shares: DataFrame, depth: int = 3) -> tuple | None:
    """The elementwise sum of the arrays in rows of :func:`partial`; None without rows.

    Shares are added in groups of tasks before the rest goes to the driver, so
    neither a task nor the driver takes an array from every task.
    """

    def plus(total, share):
        return share if total is None else total if share is None else tuple(a + b for a, b in zip(total, share))

    return shares.rdd.map(lambda row: pickle.loads(row.parts)).treeAggregate(None, plus, plus, depth)
