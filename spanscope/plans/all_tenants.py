"""Whole-table forms: every tenant and commit in one job.

The service answers one tenant, commit and edge per request; a Spark user
wants all of them at once. Every slice of these results equals the
single-tenant query for that tenant and commit (timelines without a cursor).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanscope.functions import time_bucket
from spanscope.operators.breakdown import call_rollup, edges_from_rollup, rollup_breakdown
from spanscope.operators.calls import span_calls
from spanscope.operators.edges import GRAPH_COLUMNS, directed_edges, merge_directions
from spanscope.operators.filters import check_bucket, filter_time_closed, filter_time_half_open
from spanscope.operators.summary import summarize_graph
from spanscope.operators.timeline import bucket_counts

TENANT_COMMIT = ["landscape", "commit_hash"]

# Zoom levels of the multi-resolution timeline: 1 s, 10 s, 1 min and 1 h in ns.
ZOOM_LEVELS_NS = [10**9, 10**10, 6 * 10**10, 36 * 10**11]

HOUR_NS = 36 * 10**11
MINUTE_NS = 6 * 10**10


def span_timeline_all(spans: DataFrame, bucket_ns: int = 10**10) -> DataFrame:
    """Spans per (tenant, commit, bucket); no cursor, so bucket 0 is kept."""
    check_bucket(bucket_ns)
    return bucket_counts(spans, bucket_ns, TENANT_COMMIT)


def multi_resolution_timeline(spans: DataFrame, levels=ZOOM_LEVELS_NS) -> DataFrame:
    """Timelines at several bucket widths from one scan.

    The finest level is aggregated first; coarser levels re-aggregate those
    counts whenever each width divides the next, so the spans are read and
    shuffled once and every further level works on far fewer rows.
    """
    levels = sorted(int(b) for b in levels)
    for b in levels:
        check_bucket(b)
    finest = span_timeline_all(spans, levels[0])
    parts = [finest.withColumn("bucket_ns", F.lit(levels[0]).cast("bigint"))]
    prev_width, prev = levels[0], finest
    for b in levels[1:]:
        if b % prev_width == 0:
            level = prev.groupBy(
                *TENANT_COMMIT, time_bucket("epoch_ns", b).alias("epoch_ns")
            ).agg(F.sum("span_count").alias("span_count"))
        else:
            level = span_timeline_all(spans, b)
        parts.append(level.withColumn("bucket_ns", F.lit(b).cast("bigint")))
        prev_width, prev = b, level
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select(*TENANT_COMMIT, "bucket_ns", "epoch_ns", "span_count")


def object_timeline(spans: DataFrame, bucket_ns: int = MINUTE_NS) -> DataFrame:
    """Spans started and time spent per (tenant, commit, object, minute)."""
    check_bucket(bucket_ns)
    return spans.groupBy(
        *TENANT_COMMIT, "object_id", time_bucket("start_ns", bucket_ns).alias("epoch_ns")
    ).agg(
        F.count(F.lit(1)).alias("span_count"),
        F.sum("duration_ns").alias("execution_time"),
    )


def directed_edges_all(spans: DataFrame) -> DataFrame:
    """Unmerged directed edges per tenant and child commit."""
    edges = directed_edges(span_calls(spans), TENANT_COMMIT)
    return edges.select(
        *TENANT_COMMIT, "source_id", "target_id",
        "request_count", "function_count", "execution_time", "from_ns", "to_ns",
    )


def communication_graph_all(
    spans: DataFrame, approx_functions: float | None = None, from_ns: int = 0, to_ns: int | None = None
) -> DataFrame:
    """Merged communication graph of every tenant and commit, children starting in ``[from_ns, to_ns)``.

    The commit is the child's: it joins the edge keys and the reverse-edge
    pairing, but not the parent join. ``approx_functions`` switches the
    distinct function count to a HyperLogLog estimate.
    """
    calls = span_calls(spans, filter_time_half_open(spans, from_ns, to_ns))
    edges = directed_edges(calls, TENANT_COMMIT, approx_functions=approx_functions)
    return merge_directions(edges, TENANT_COMMIT).select(*TENANT_COMMIT, *GRAPH_COLUMNS)


def communication_graph_windows(spans: DataFrame, window_ns: int = HOUR_NS) -> DataFrame:
    """Merged graph per tenant, commit and fixed window of the child's start."""
    check_bucket(window_ns)
    keys = [*TENANT_COMMIT, "window_start_ns"]
    calls = span_calls(spans).withColumn("window_start_ns", time_bucket("start_ns", window_ns))
    edges = directed_edges(calls, keys)
    return merge_directions(edges, keys).select(*keys, *GRAPH_COLUMNS)


def function_calls_all(
    spans: DataFrame, graph: DataFrame | None = None, from_ns: int = 0, to_ns: int | None = None
) -> DataFrame:
    """Per-function breakdown of every merged edge of every tenant and commit.

    Counts calls whose child starts in ``[from_ns, to_ns]``, both inclusive.

    Calls are reduced once to a rollup per (tenant, commit, source, target,
    callee entity, function); the merged graph is built from that rollup and
    the rollup is then joined to the graph's edges on tenant, commit and the
    unordered object pair. Spark reuses the rollup's shuffle for both uses.
    """
    rollup = call_rollup(span_calls(spans, filter_time_closed(spans, from_ns, to_ns)), TENANT_COMMIT)
    if graph is None:
        graph = merge_directions(edges_from_rollup(rollup, TENANT_COMMIT), TENANT_COMMIT)
    edges = graph.select(
        *TENANT_COMMIT,
        F.col("source_id").alias("edge_source"),
        F.col("target_id").alias("edge_target"),
    )
    out = rollup_breakdown(rollup, edges, TENANT_COMMIT)
    return out.select(
        *TENANT_COMMIT,
        F.col("edge_source").alias("source_id"),
        F.col("edge_target").alias("target_id"),
        "id", "name", "is_forward", "call_count", "execution_time",
    )


def summary_flat_all(graph: DataFrame) -> DataFrame:
    """Communication summary of every tenant and commit as flat rows."""
    return summarize_graph(graph, TENANT_COMMIT)


def top_edges(graph: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest merged edges of each tenant and commit.

    Ranked by call count, then execution time (both descending), then source
    and target bytewise. The window partitions hold merged edges, whose
    number is bounded by the square of a tenant's object count, not by span
    volume.
    """
    w = Window.partitionBy(*TENANT_COMMIT).orderBy(
        F.col("request_count").desc(), F.col("execution_time").desc(),
        F.col("source_id").asc(), F.col("target_id").asc(),
    )
    ranked = graph.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        *TENANT_COMMIT, F.col("rank").cast("int").alias("rank"),
        "source_id", "target_id", "request_count", "execution_time",
    )


def object_degrees(edges: DataFrame) -> DataFrame:
    """Fan-out and fan-in of every object in each tenant's and commit's directed graph.

    A self-loop counts in both degrees. Each directed edge is emitted once
    as an outgoing and once as an incoming record, then summed per object.
    """
    out_side = edges.select(
        *TENANT_COMMIT, F.col("source_id").alias("object_id"),
        F.lit(1).alias("out_degree"), F.lit(0).alias("in_degree"),
        F.col("request_count").alias("calls_out"), F.lit(0).cast("bigint").alias("calls_in"),
    )
    in_side = edges.select(
        *TENANT_COMMIT, F.col("target_id").alias("object_id"),
        F.lit(0).alias("out_degree"), F.lit(1).alias("in_degree"),
        F.lit(0).cast("bigint").alias("calls_out"), F.col("request_count").alias("calls_in"),
    )
    return out_side.unionByName(in_side).groupBy(*TENANT_COMMIT, "object_id").agg(
        F.sum("out_degree").cast("bigint").alias("out_degree"),
        F.sum("in_degree").cast("bigint").alias("in_degree"),
        F.sum("calls_out").alias("calls_out"),
        F.sum("calls_in").alias("calls_in"),
    )
