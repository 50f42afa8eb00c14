"""Span counts per epoch-aligned time bucket."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscope.functions import time_bucket


def bucket_counts(spans: DataFrame, bucket_ns, keys: Sequence[str] = ()) -> DataFrame:
    """Spans per (keys, bucket). Sparse: empty buckets get no row.

    Every span counts where it starts, roots and orphans included. The count
    is combined map-side, so a hot tenant or bucket never ships raw rows
    through the shuffle.
    """
    return (
        spans.groupBy(*keys, time_bucket("start_ns", bucket_ns).alias("epoch_ns"))
        .agg(F.count(F.lit(1)).alias("span_count"))
    )


def sort_timeline(timeline: DataFrame) -> DataFrame:
    """Ascending by bucket start: the one ordered result of the service."""
    return timeline.orderBy("epoch_ns")
