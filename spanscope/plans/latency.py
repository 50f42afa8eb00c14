"""Latency distributions of edges and functions, exact and approximate."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscope.operators.calls import span_calls
from spanscope.operators.percentiles import exact_percentiles
from spanscope.functions import time_bucket

EDGE_KEYS = ["landscape", "commit_hash", "source_id", "target_id"]
FUNCTION_KEYS = ["landscape", "entity_id", "func_name"]
HOUR_NS = 36 * 10**11


def edge_latency_percentiles(spans: DataFrame) -> DataFrame:
    """Exact nearest-rank p50/p90/p99 of callee duration per directed edge and child commit."""
    calls = span_calls(spans)
    return exact_percentiles(
        calls, EDGE_KEYS, "duration_ns", {"p50_ns": 0.5, "p90_ns": 0.9, "p99_ns": 0.99}, "call_count"
    )


def approx_edge_latency_percentiles(spans: DataFrame, accuracy: int = 10000) -> DataFrame:
    """p50/p90/p99 per directed edge from mergeable quantile sketches, exact call counts.

    Each returned value is an observed duration whose rank is within about
    ``n / accuracy`` of the exact one; sketches merge map-side, so memory per
    group stays bounded however many calls an edge has.
    """
    calls = span_calls(spans)
    out = calls.groupBy(*EDGE_KEYS).agg(
        F.count(F.lit(1)).alias("call_count"),
        F.percentile_approx("duration_ns", [0.5, 0.9, 0.99], accuracy).alias("p"),
    )
    return out.select(
        *EDGE_KEYS, "call_count",
        F.col("p")[0].alias("p50_ns"), F.col("p")[1].alias("p90_ns"), F.col("p")[2].alias("p99_ns"),
    )


def function_latency_percentiles(spans: DataFrame) -> DataFrame:
    """Exact nearest-rank p50/p95/p99 and maximum duration per tenant function, all commits."""
    quantiles = {"p50_ns": 0.5, "p95_ns": 0.95, "p99_ns": 0.99}
    return exact_percentiles(spans, FUNCTION_KEYS, "duration_ns", quantiles, "span_count", "max_ns")


def slow_spans(spans: DataFrame) -> DataFrame:
    """Spans at or above the exact p99 duration of their own function.

    ``spans`` needs ``trace_id``. The per-function threshold joins back on
    the function key; a function with very many spans is a skewed key on the
    span side only, which adaptive skew-join handling splits.
    """
    p99 = exact_percentiles(spans, FUNCTION_KEYS, "duration_ns", {"p99_ns": 0.99}).select(
        *FUNCTION_KEYS, "p99_ns"
    )
    return spans.join(p99, FUNCTION_KEYS, "inner").where(F.col("duration_ns") >= F.col("p99_ns")).select(
        "landscape", "span_id", "trace_id", "entity_id", "func_name", "start_ns", "duration_ns", "p99_ns"
    )


def heavy_hitter_functions(spans: DataFrame, share: float = 0.01) -> DataFrame:
    """Entities receiving at least ``share`` of their tenant's spans (entity ``''`` excluded).

    Counts are exact: one map-side-combined aggregation per (tenant, entity)
    holds bounded memory per task and needs no sketch. The tenant's total is
    summed from those per-entity counts, so the spans are scanned once.
    """
    per_entity = spans.groupBy("landscape", "entity_id").agg(F.count(F.lit(1)).alias("approx_count"))
    totals = per_entity.groupBy("landscape").agg(F.sum("approx_count").alias("n"))
    threshold = F.lit(Decimal(str(share))).cast("decimal(20,10)")
    return (
        per_entity.where(F.col("entity_id") != "")
        .join(totals, "landscape", "inner")
        .where(F.col("approx_count").cast("decimal(20,0)") >= F.col("n").cast("decimal(20,0)") * threshold)
        .select("landscape", "entity_id", "approx_count")
    )


def approx_trace_timeline(spans: DataFrame, bucket_ns: int = HOUR_NS, rsd: float = 0.01) -> DataFrame:
    """Spans (exact) and estimated distinct traces (HyperLogLog) per tenant and hour."""
    return spans.groupBy("landscape", time_bucket("start_ns", bucket_ns).alias("epoch_ns")).agg(
        F.count(F.lit(1)).alias("span_count"),
        F.approx_count_distinct("trace_id", rsd).alias("trace_estimate"),
    )


def commit_latency_shift(spans: DataFrame) -> DataFrame:
    """How each directed edge's exact median and p99 callee duration change from a commit to the next.

    Commits of a tenant are ordered as in the commit graph diff; an edge is
    reported when it has calls under both commits of a pair. Shifts are the
    later commit's value minus the earlier one's.
    """
    from spanscope.plans.graphs import commit_pairs

    calls = span_calls(spans).where(F.col("commit_hash") != "")
    pct = exact_percentiles(calls, EDGE_KEYS, "duration_ns", {"p50_ns": 0.5, "p99_ns": 0.99}, "call_count")
    before = pct.select(
        "landscape", F.col("commit_hash").alias("from_commit"), "source_id", "target_id",
        F.col("call_count").alias("from_calls"), F.col("p50_ns").alias("from_p50_ns"), F.col("p99_ns").alias("from_p99_ns"),
    )
    after = pct.select(
        "landscape", F.col("commit_hash").alias("to_commit"), "source_id", "target_id",
        F.col("call_count").alias("to_calls"), F.col("p50_ns").alias("to_p50_ns"), F.col("p99_ns").alias("to_p99_ns"),
    )
    joined = commit_pairs(spans).join(before, ["landscape", "from_commit"]).join(
        after, ["landscape", "to_commit", "source_id", "target_id"]
    )
    return joined.select(
        "landscape", "from_commit", "to_commit", "source_id", "target_id",
        "from_calls", "to_calls", "from_p50_ns", "to_p50_ns", "from_p99_ns", "to_p99_ns",
        (F.col("to_p50_ns") - F.col("from_p50_ns")).alias("p50_shift_ns"),
        (F.col("to_p99_ns") - F.col("from_p99_ns")).alias("p99_shift_ns"),
    )
