"""Activity sessions: stretches of a tenant's span starts without a long quiet gap."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanscope.functions import time_bucket

FIVE_MINUTES_NS = 3 * 10**11


def activity_buckets(spans: DataFrame, gap_ns: int = FIVE_MINUTES_NS) -> DataFrame:
    """Per tenant and ``gap_ns``-wide bucket: first start, last start and span count."""
    if not isinstance(gap_ns, int) or gap_ns <= 0:
        raise ValueError("gap_ns must be a positive integer")
    return spans.groupBy("landscape", time_bucket("start_ns", gap_ns).alias("b")).agg(
        F.min("start_ns").alias("lo"), F.max("start_ns").alias("hi"), F.count(F.lit(1)).alias("n")
    )


def sessions_from_buckets(buckets: DataFrame, gap_ns: int = FIVE_MINUTES_NS) -> DataFrame:
    """Sessions from bucket aggregates: a new session starts where the gap to the previous bucket's last start exceeds ``gap_ns``."""
    w = Window.partitionBy("landscape").orderBy("b")
    prev_hi = F.lag("hi").over(w)
    starts = buckets.withColumn(
        "new_session", F.when(prev_hi.isNull() | (F.col("lo") - prev_hi > gap_ns), 1).otherwise(0)
    )
    numbered = starts.withColumn(
        "session", F.sum("new_session").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return numbered.groupBy("landscape", "session").agg(
        F.min("lo").alias("session_start_ns"),
        F.max("hi").alias("session_last_start_ns"),
        F.sum("n").alias("span_count"),
    ).select("landscape", "session_start_ns", "session_last_start_ns", "span_count")


def activity_sessions(spans: DataFrame, gap_ns: int = FIVE_MINUTES_NS) -> DataFrame:
    """Split each tenant's span starts into sessions where the gap between
    consecutive starts exceeds ``gap_ns``; equal starts never split.

    Starts are first reduced to buckets ``gap_ns`` wide (first start, last
    start, count): two starts in one bucket are less than ``gap_ns`` apart,
    so a session boundary can only fall between buckets. Only the bucket
    rows, whose number is bounded by the tenant's time range rather than its
    span volume, are ordered in a window to find the boundaries. The same
    bucket aggregates can be kept current from a stream
    (:func:`spanscope.streaming.jobs.activity_buckets_query`).
    """
    return sessions_from_buckets(activity_buckets(spans, gap_ns), gap_ns)
