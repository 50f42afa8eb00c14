"""Span filters and argument checks shared by the single-tenant queries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LONG_MAX = 2**63 - 1


def check_landscape(landscape: str) -> None:
    if not isinstance(landscape, str) or landscape == "":
        raise ValueError("landscape must be a non-empty string")


def check_endpoint(name: str, value: str) -> None:
    if not isinstance(value, str) or value == "":
        raise ValueError(f"{name} must be a non-empty string")


def check_bound(name: str, value, allow_none: bool = False) -> None:
    if value is None and allow_none:
        return
    if not isinstance(value, int) or isinstance(value, bool):
        raise ValueError(f"{name} must be an integer")
    if value < 0 or value > LONG_MAX:
        raise ValueError(f"{name} must lie in [0, 2^63-1]")


def check_bucket(bucket_ns) -> None:
    if not isinstance(bucket_ns, int) or isinstance(bucket_ns, bool) or bucket_ns <= 0:
        raise ValueError("bucket_ns must be a positive integer")
    if bucket_ns > LONG_MAX:
        raise ValueError("bucket_ns must not exceed 2^63-1")


def filter_landscape(spans: DataFrame, landscape: str) -> DataFrame:
    """Spans of one tenant, matched exactly (case and white space count)."""
    check_landscape(landscape)
    return spans.where(F.col("landscape") == F.lit(landscape))


def filter_commit(spans: DataFrame, commit: str = "") -> DataFrame:
    """Spans of one revision. ``''`` selects spans without a commit; it is not a wildcard."""
    if not isinstance(commit, str):
        raise ValueError("commit must be a string")
    return spans.where(F.col("commit_hash") == F.lit(commit))


def filter_time_half_open(spans: DataFrame, from_ns: int = 0, to_ns: int | None = None) -> DataFrame:
    """Spans starting in ``[from_ns, to_ns)``; ``to_ns=None`` means no upper bound."""
    check_bound("from_ns", from_ns)
    check_bound("to_ns", to_ns, allow_none=True)
    cond = F.col("start_ns") >= F.lit(from_ns)
    if to_ns is not None:
        cond = cond & (F.col("start_ns") < F.lit(to_ns))
    return spans.where(cond)


def filter_time_closed(spans: DataFrame, from_ns: int = 0, to_ns: int | None = None) -> DataFrame:
    """Spans starting in ``[from_ns, to_ns]``; ``to_ns=None`` means no upper bound."""
    check_bound("from_ns", from_ns)
    check_bound("to_ns", to_ns, allow_none=True)
    cond = F.col("start_ns") >= F.lit(from_ns)
    if to_ns is not None:
        cond = cond & (F.col("start_ns") <= F.lit(to_ns))
    return spans.where(cond)


def unseen_condition(newest_ns, oldest_ns, bucket_ns) -> F.Column:
    """Spans outside the range ``[oldest, newest + bucket)`` a polling caller already holds."""
    def lit(v):
        return v if isinstance(v, F.Column) else F.lit(v).cast("long")

    start = F.col("start_ns")
    return (start >= lit(newest_ns) + lit(bucket_ns)) | (start < lit(oldest_ns))


def filter_unseen(spans: DataFrame, newest_ns: int, oldest_ns: int, bucket_ns: int) -> DataFrame:
    """Drop the spans of the buckets the caller already has (applied per span, before bucketing)."""
    check_bound("newest_ns", newest_ns)
    check_bound("oldest_ns", oldest_ns)
    check_bucket(bucket_ns)
    if newest_ns + bucket_ns > LONG_MAX:
        # Nothing can start at or after the cursor's end; only the older side remains.
        return spans.where(F.col("start_ns") < F.lit(oldest_ns))
    return spans.where(unseen_condition(newest_ns, oldest_ns, bucket_ns))
