"""Summaries over a merged communication graph."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscope.operators.edges import EDGE_METRICS

SUMMARY_COLUMNS = [
    "edge_count",
    "from_ns",
    "to_ns",
    "request_count_min",
    "request_count_max",
    "function_count_min",
    "function_count_max",
    "execution_time_min",
    "execution_time_max",
]


def summary_aggregates() -> list:
    """Edge count, time envelope and min/max of each merged metric (as doubles)."""
    aggs = [
        F.count(F.lit(1)).alias("edge_count"),
        F.min("from_ns").alias("from_ns"),
        F.max("to_ns").alias("to_ns"),
    ]
    for m in EDGE_METRICS:
        aggs.append(F.min(F.col(m).cast("double")).alias(f"{m}_min"))
        aggs.append(F.max(F.col(m).cast("double")).alias(f"{m}_max"))
    return aggs


def summarize_graph(graph: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One summary row per key group; with no keys, exactly one row.

    An empty graph gives ``edge_count`` 0 and nulls elsewhere. All metrics
    are ordinary partial aggregates, so no edge list is gathered anywhere.
    """
    keys = list(keys)
    if keys:
        return graph.groupBy(*keys).agg(*summary_aggregates())
    return graph.agg(*summary_aggregates())
