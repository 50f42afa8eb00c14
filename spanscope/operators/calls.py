"""Parent-child calls: the self-join every graph query starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CALL_COLUMNS = [
    "landscape",
    "commit_hash",
    "span_id",
    "parent_span_id",
    "source_id",
    "target_id",
    "entity_id",
    "func_name",
    "start_ns",
    "duration_ns",
]


def span_calls(spans: DataFrame, children: DataFrame | None = None, extra: tuple[str, ...] = ()) -> DataFrame:
    """Pair each child span with every span of its tenant whose id is its parent id.

    ``spans`` supplies the parents; ``children`` (default: ``spans``) the
    callees, already narrowed by any time, commit or object filter. Filters
    apply to the child only: a parent may start at any time and carry any
    commit. The key is (tenant, span id) without a trace id, so a span id
    reused by another tenant never matches, and a parent stored twice yields
    each of its calls twice.

    Roots (parent id ``''``) are removed from the child side before the
    shuffle: they share one key and can never match a non-empty span id.
    ``extra`` names further child columns to carry (such as ``status_code``).
    Both sides are projected to the few columns the aggregations need, so
    the join shuffles narrow rows; adaptive execution picks broadcast or
    sort-merge and splits skewed parent keys at run time. The span id comes
    first in the join key, since sorting by a tenant's name first would
    compare whole rows nearly every time.
    """
    if children is None:
        children = spans
    kids = children.where(F.col("parent_span_id") != "").select(
        "landscape",
        "commit_hash",
        "span_id",
        "parent_span_id",
        F.col("object_id").alias("target_id"),
        "entity_id",
        "func_name",
        "start_ns",
        "duration_ns",
        *extra,
    )
    parents = spans.select(
        "landscape",
        F.col("span_id").alias("parent_span_id"),
        F.col("object_id").alias("source_id"),
    )
    return kids.join(parents, ["parent_span_id", "landscape"], "inner").select(*CALL_COLUMNS, *extra)
