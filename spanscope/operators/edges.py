"""Directed call edges and their merge into undirected communication edges."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanscope.functions import nullif_zero, span_end

EDGE_METRICS = ["request_count", "function_count", "execution_time"]

GRAPH_COLUMNS = [
    "source_id",
    "target_id",
    "id",
    "name",
    "is_bidirectional",
    "from_ns",
    "to_ns",
    "request_count",
    "function_count",
    "execution_time",
]


def _sketch_size(deviation: float) -> int:
    """Binary logarithm of the registers that a HyperLogLog sketch needs for a relative standard deviation."""
    return min(21, max(4, math.ceil(2 * math.log2(1.04 / deviation))))


def directed_edges(
    calls: DataFrame,
    keys: Sequence[str] = ("landscape", "commit_hash"),
    approx_functions: float | None = None,
) -> DataFrame:
    """Aggregate calls per (keys, source, target).

    ``request_count`` counts calls, ``function_count`` distinct callee
    function names (``''`` is a name), ``execution_time`` sums callee
    durations, and the bounds are the first child start and the last child
    end.

    The exact form aggregates twice: first per (edge, function name), then
    per edge, where the number of function rows is the distinct count. Both
    steps combine map-side, so an edge holding a large share of all calls
    never sends raw rows through a shuffle into one task. With
    ``approx_functions`` set, the distinct count is a HyperLogLog estimate
    with that relative standard deviation, computed in a single aggregation.
    Its sketches grow with the functions they have seen, so the many edges with
    few functions take little memory.
    """
    keys = list(keys)
    edge = [*keys, "source_id", "target_id"]
    if approx_functions is not None:
        return calls.groupBy(*edge).agg(
            F.count(F.lit(1)).alias("request_count"),
            F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("func_name"), _sketch_size(approx_functions))).alias("function_count"),
            F.sum("duration_ns").alias("execution_time"),
            F.min("start_ns").alias("from_ns"),
            F.max(span_end()).alias("to_ns"),
        )
    per_function = calls.groupBy(*edge, "func_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("duration_ns").alias("t"),
        F.min("start_ns").alias("lo"),
        F.max(span_end()).alias("hi"),
    )
    return per_function.groupBy(*edge).agg(
        F.sum("n").alias("request_count"),
        F.count(F.lit(1)).alias("function_count"),
        F.sum("t").alias("execution_time"),
        F.min("lo").alias("from_ns"),
        F.max("hi").alias("to_ns"),
    )


def pair_reverse_edges(edges: DataFrame, keys: Sequence[str] = ("landscape", "commit_hash")) -> DataFrame:
    """Attach to each directed edge its reverse edge as the struct ``rev`` (null when missing).

    The reverse of (a, b) is (b, a); a self-loop is its own reverse. It is
    found with a window over the unordered pair instead of a self-join: each
    window partition holds at most the two directions of one pair, so it
    cannot skew, and the edge table is scanned once.
    """
    keys = list(keys)
    lo = F.least("source_id", "target_id")
    hi = F.greatest("source_id", "target_id")
    w = Window.partitionBy(*keys, lo, hi).orderBy("source_id")
    row = F.struct("source_id", "from_ns", "to_ns", *EDGE_METRICS)
    rev = F.when(F.col("source_id") == F.col("target_id"), row).otherwise(
        F.coalesce(F.lead(row).over(w), F.lag(row).over(w))
    )
    return edges.withColumn("rev", rev)


def _rev_source() -> F.Column:
    # A missing reverse edge reads as an empty source, as an unmatched outer join would.
    return F.coalesce(F.col("rev.source_id"), F.lit(""))


def filter_canonical_edges(paired: DataFrame) -> DataFrame:
    """Keep one of two mirrored edges (source bytewise first) and every one-way edge.

    An edge whose reverse has an empty source counts as one-way, so both
    ``''->A`` and ``A->''`` survive.
    """
    return paired.where((F.col("source_id") <= F.col("target_id")) | (_rev_source() == F.lit("")))


def bidirectional_flag() -> F.Column:
    """Whether the reverse edge exists with a non-empty source."""
    return _rev_source() != F.lit("")


def merge_time_bounds() -> list[F.Column]:
    """Earliest start and latest end over both directions, ignoring a missing or 0 reverse bound."""
    return [
        F.least(F.col("from_ns"), nullif_zero("rev.from_ns")).alias("from_ns"),
        F.greatest(F.col("to_ns"), nullif_zero("rev.to_ns")).alias("to_ns"),
    ]


def merge_metrics() -> list[F.Column]:
    """Each metric plus the reverse edge's (0 when missing); a self-loop doubles."""
    return [(F.col(m) + F.coalesce(F.col(f"rev.{m}"), F.lit(0))).alias(m) for m in EDGE_METRICS]


def merge_directions(edges: DataFrame, keys: Sequence[str] = ("landscape", "commit_hash")) -> DataFrame:
    """Merge each directed edge with its reverse into one communication edge.

    For an edge a, the reverse b is the edge (a.target, a.source); a
    self-loop is its own reverse, so its metrics come out doubled. Edge a is
    kept when its source sorts bytewise at or before its target, when b is
    missing, or when b's source is ``''`` (an empty object id reads as "no
    match"). ``is_bidirectional`` says whether b exists with a non-empty
    source; metrics add b's (0 when missing); bounds take the least start and
    greatest end, ignoring a missing or 0 bound of b.
    """
    keys = list(keys)
    kept = filter_canonical_edges(pair_reverse_edges(edges, keys))
    return kept.select(
        *keys,
        "source_id",
        "target_id",
        edge_id().alias("id"),
        edge_name().alias("name"),
        bidirectional_flag().alias("is_bidirectional"),
        *merge_time_bounds(),
        *merge_metrics(),
    )


def edge_id() -> F.Column:
    """``source-target``. Ids can collide (``a-b``,``c`` and ``a``,``b-c``), so never key on them."""
    return F.concat(F.col("source_id"), F.lit("-"), F.col("target_id"))


def edge_name() -> F.Column:
    """``source - target``."""
    return F.concat(F.col("source_id"), F.lit(" - "), F.col("target_id"))


def metrics_map() -> F.Column:
    """The three merged metrics as a map of doubles, keyed as the service names them."""
    return F.create_map(
        F.lit("requestCount"), F.col("request_count").cast("double"),
        F.lit("functionCount"), F.col("function_count").cast("double"),
        F.lit("executionTime"), F.col("execution_time").cast("double"),
    )
