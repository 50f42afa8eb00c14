"""Exact nearest-rank percentiles that stay distributed for any group size.

The q-percentile of n values sorted ascending v1..vn is v_k with
k = max(1, ceil(q*n)). Values are first reduced to (group, value,
multiplicity) and sorted into ranges by group and value, so that a large group
spreads over several ranges. A running count within each range, plus the
counts of the group's ranges before it, gives every value's rank; all
percentiles of a group are read from the same ranks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanscope.session import scratch_root


def _rank_for(n_col: F.Column, fraction: float) -> F.Column:
    """``max(1, ceil(q*n))`` in exact decimal arithmetic (0.9 * 10 is 9, not 9.000000000000002)."""
    share = F.lit(str(fraction)).cast("decimal(20,10)")
    return F.greatest(F.lit(1).cast("long"), F.ceil(n_col.cast("decimal(20,0)") * share).cast("long"))


def exact_percentiles(
    values: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    count_col: str = "n",
    max_col: str | None = None,
) -> DataFrame:
    """One row per group of ``keys``: the group's size and its nearest-rank percentiles.

    ``quantiles`` maps output column names to fractions in (0, 1]. Repeated
    values count as often as they occur. ``max_col`` names a column for the
    largest value, if wanted.
    """
    keys = list(keys)
    scratch_root(values.sparkSession)
    counts = values.groupBy(*keys, F.col(value_col).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    ranged = counts.repartitionByRange(*keys, "v").withColumn("range", F.spark_partition_id()).checkpoint()

    sizes = ranged.groupBy(*keys, "range").agg(F.sum("c").alias("size"))
    group = Window.partitionBy(*keys)
    before = group.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select(
        *keys, "range", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("shift"), F.sum("size").over(group).alias(count_col)
    )
    within = Window.partitionBy(*keys, "range").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = ranged.withColumn("rank", F.sum("c").over(within)).join(shifts, [*keys, "range"])
    rank = F.col("rank") + F.col("shift")
    # The smallest value whose rank reaches k is the k-th.
    picked = [F.min(F.when(rank >= _rank_for(F.col(count_col), q), F.col("v"))).alias(name) for name, q in quantiles.items()]
    largest = [F.max("v").alias(max_col)] if max_col else []
    return ranked.groupBy(*keys, count_col).agg(*picked, *largest)
