"""The four questions the span query service answers, for one tenant at a time.

Each function validates its arguments and returns a lazy DataFrame over a
canonical span frame (see :func:`spanscope.sources.spans.normalize_spans` or
:func:`spanscope.sources.tables.read_spans`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscope.operators.breakdown import call_direction, filter_endpoint_pair
from spanscope.operators.calls import span_calls
from spanscope.operators.edges import GRAPH_COLUMNS, directed_edges, merge_directions
from spanscope.operators.filters import (
    check_bound,
    check_bucket,
    check_endpoint,
    filter_commit,
    filter_landscape,
    filter_time_closed,
    filter_time_half_open,
    filter_unseen,
)
from spanscope.operators.summary import summarize_graph
from spanscope.operators.timeline import bucket_counts, sort_timeline


def span_timeline(
    spans: DataFrame,
    landscape: str,
    bucket_ns: int = 10**10,
    newest_ns: int = 0,
    oldest_ns: int = 0,
    commit: str = "",
) -> DataFrame:
    """Span count per epoch-aligned bucket, ascending, skipping buckets the caller holds.

    Spans starting in ``[oldest_ns, newest_ns + bucket_ns)`` are dropped
    before bucketing, so with the default cursor the epoch's first bucket is
    hidden, and an unaligned cursor gives partial counts.
    """
    check_bucket(bucket_ns)
    check_bound("newest_ns", newest_ns)
    check_bound("oldest_ns", oldest_ns)
    kept = filter_unseen(filter_commit(filter_landscape(spans, landscape), commit), newest_ns, oldest_ns, bucket_ns)
    return sort_timeline(bucket_counts(kept, bucket_ns))


def communication_graph(
    spans: DataFrame,
    landscape: str,
    from_ns: int = 0,
    to_ns: int | None = None,
    commit: str = "",
) -> DataFrame:
    """Merged communication edges of one tenant and commit, children starting in ``[from_ns, to_ns)``.

    Time and commit filter the child only; the parent side is narrowed to
    the tenant (which Catalyst also derives from the join key and pushes to
    the scan).
    """
    tenant = filter_landscape(spans, landscape)
    children = filter_time_half_open(filter_commit(tenant, commit), from_ns, to_ns)
    calls = span_calls(tenant, children)
    edges = directed_edges(calls, keys=())
    return merge_directions(edges, keys=()).select(*GRAPH_COLUMNS)


def communication_summary(graph: DataFrame) -> DataFrame:
    """One row over a merged graph: edge count, time envelope, min/max of each metric."""
    return summarize_graph(graph)


def function_calls(
    spans: DataFrame,
    landscape: str,
    source_id: str,
    target_id: str,
    from_ns: int = 0,
    to_ns: int | None = None,
    commit: str = "",
) -> DataFrame:
    """Functions behind one edge: per callee entity, object and function name.

    Calls in either direction between the two objects count, with the child
    starting in ``[from_ns, to_ns]`` (both inclusive). ``is_forward`` says the
    callee is ``target_id``, so swapping the arguments flips it. A self-loop
    is not doubled here.
    """
    check_endpoint("source_id", source_id)
    check_endpoint("target_id", target_id)
    pair = [source_id, target_id]
    tenant = filter_landscape(spans, landscape)
    children = filter_time_closed(filter_commit(tenant, commit), from_ns, to_ns).where(
        F.col("object_id").isin(pair)
    )
    parents = tenant.where(F.col("object_id").isin(pair))
    calls = filter_endpoint_pair(span_calls(parents, children), source_id, target_id)
    totals = calls.groupBy("entity_id", "func_name", "target_id").agg(
        F.count(F.lit(1)).alias("call_count"), F.sum("duration_ns").alias("execution_time")
    )
    return totals.select(
        F.col("entity_id").alias("id"), F.col("func_name").alias("name"),
        call_direction(F.lit(target_id)).alias("is_forward"), "call_count", "execution_time",
    )
