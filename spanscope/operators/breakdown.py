"""Per-function breakdown of communication edges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BREAKDOWN_COLUMNS = ["id", "name", "is_forward", "call_count", "execution_time"]


def filter_endpoint_pair(calls: DataFrame, source_id: str, target_id: str) -> DataFrame:
    """Calls between two objects, in either direction."""
    s, t = F.lit(source_id), F.lit(target_id)
    return calls.where(
        ((F.col("source_id") == s) & (F.col("target_id") == t))
        | ((F.col("source_id") == t) & (F.col("target_id") == s))
    )


def call_direction(target: F.Column) -> F.Column:
    """``is_forward``: the callee is the edge's named target, so naming order decides it."""
    return F.col("target_id") == target


def calls_between(calls: DataFrame, edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Calls whose endpoints are an edge's two objects, in either direction.

    ``edges`` carries ``keys`` plus ``edge_source`` and ``edge_target``. The
    equi-join uses the unordered pair (least, greatest), so it shuffles on a
    plain key; a call joins every edge row naming its pair.
    """
    keys = list(keys)
    c = calls.withColumn("pair_lo", F.least("source_id", "target_id")).withColumn(
        "pair_hi", F.greatest("source_id", "target_id")
    )
    e = edges.withColumn("pair_lo", F.least("edge_source", "edge_target")).withColumn(
        "pair_hi", F.greatest("edge_source", "edge_target")
    )
    joined = c.join(e, keys + ["pair_lo", "pair_hi"], "inner")
    return joined.where(
        ((F.col("source_id") == F.col("edge_source")) & (F.col("target_id") == F.col("edge_target")))
        | ((F.col("source_id") == F.col("edge_target")) & (F.col("target_id") == F.col("edge_source")))
    )


def call_rollup(calls: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Calls reduced to one row per (keys, source, target, callee entity, function name).

    Carries call count, total and bounds, so both the merged graph and the
    per-function breakdown can be built from it; it combines map-side, so
    the expensive call rows are shuffled once, already reduced.
    """
    return calls.groupBy(*keys, "source_id", "target_id", "entity_id", "func_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("duration_ns").alias("t"),
        F.min("start_ns").alias("lo"),
        F.max(F.col("start_ns") + F.col("duration_ns")).alias("hi"),
    )


def edges_from_rollup(rollup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Directed edges (as :func:`spanscope.operators.edges.directed_edges`) from a call rollup."""
    keys = list(keys)
    edge = [*keys, "source_id", "target_id"]
    per_function = rollup.groupBy(*edge, "func_name").agg(
        F.sum("n").alias("n"), F.sum("t").alias("t"), F.min("lo").alias("lo"), F.max("hi").alias("hi")
    )
    return per_function.groupBy(*edge).agg(
        F.sum("n").alias("request_count"),
        F.count(F.lit(1)).alias("function_count"),
        F.sum("t").alias("execution_time"),
        F.min("lo").alias("from_ns"),
        F.max("hi").alias("to_ns"),
    )


def rollup_breakdown(rollup: DataFrame, edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per-function breakdown of every edge row of ``edges`` from a call rollup.

    The rollup's rows stand for many calls each, so few rows meet the edges.
    """
    keys = list(keys)
    between = calls_between(rollup, edges, keys)
    grouped = between.groupBy(
        *keys, "edge_source", "edge_target", "entity_id", "target_id", "func_name"
    ).agg(F.sum("n").alias("call_count"), F.sum("t").alias("execution_time"))
    return grouped.select(
        *keys,
        "edge_source",
        "edge_target",
        F.col("entity_id").alias("id"),
        F.col("func_name").alias("name"),
        call_direction(F.col("edge_target")).alias("is_forward"),
        "call_count",
        "execution_time",
    )
