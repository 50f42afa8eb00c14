"""The last known value at every point of a series, for series of any length."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanscope.session import scratch_root


def carry_forward(points: DataFrame, keys: Sequence[str], at: str, value: str) -> DataFrame:
    """Fill each null ``value`` with the one at the greatest earlier ``at`` of its series.

    ``points`` has one row per (``keys``, ``at``). Rows before a series' first value stay null. Points
    are sorted into ranges, so that a long series spreads over several tasks;
    each range then starts from the last value of the ranges before it.
    """
    keys = list(keys)
    scratch_root(points.sparkSession)
    ranged = points.select(*keys, at, value).repartitionByRange(*keys, at).withColumn("range", F.spark_partition_id()).checkpoint()
    ends = ranged.groupBy(*keys, "range").agg(F.max_by(value, F.when(F.col(value).isNotNull(), F.col(at))).alias("end"))
    before = Window.partitionBy(*keys).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ends.select(*keys, "range", F.last("end", ignorenulls=True).over(before).alias("start"))
    within = Window.partitionBy(*keys, "range").orderBy(at).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = ranged.withColumn(value, F.last(value, ignorenulls=True).over(within)).join(starts, [*keys, "range"])
    return known.select(*keys, at, F.coalesce(value, "start").alias(value))
