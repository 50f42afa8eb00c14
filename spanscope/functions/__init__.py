"""Column helpers: small expressions reused by many jobs, all Spark built-ins."""

from spanscope.functions.columns import (
    floor_div,
    log2_bucket,
    nullif_zero,
    span_end,
    time_bucket,
)

__all__ = ["floor_div", "log2_bucket", "nullif_zero", "span_end", "time_bucket"]
