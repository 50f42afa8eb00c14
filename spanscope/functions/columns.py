"""Column expressions for nanosecond clocks and buckets.

Nanosecond times stay ``bigint`` throughout: doubles lose precision above
2^53 and Spark timestamps hold only microseconds.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def time_bucket(start_ns, bucket_ns) -> Column:
    """Epoch-aligned start of the bucket holding ``start_ns``.

    Floor division in exact integer arithmetic: ``start - pmod(start, size)``.
    Division through a double would move ``1704067209999999999`` into the
    next 10 s bucket.
    """
    start = _col(start_ns)
    size = bucket_ns if isinstance(bucket_ns, Column) else F.lit(int(bucket_ns))
    return start - F.pmod(start, size)


def floor_div(value, divisor: int) -> Column:
    """Integer division rounding toward negative infinity, exact for any bigint."""
    v = _col(value)
    d = F.lit(int(divisor))
    return F.call_function("div", v - F.pmod(v, d), d)


def span_end(start_ns="start_ns", duration_ns="duration_ns") -> Column:
    """End time of a span in nanoseconds."""
    return _col(start_ns) + _col(duration_ns)


def nullif_zero(c) -> Column:
    """Null where the value is 0, so ``least``/``greatest`` skip it."""
    c = _col(c)
    return F.when(c != 0, c)


def log2_bucket(value) -> Column:
    """Largest k with 2^k <= value, or -1 for 0 (and for negative values).

    Taken from the length of the value's binary text, not from a
    floating-point logarithm, so values just below a power of two never
    round up.
    """
    v = _col(value)
    return F.when(v > 0, (F.length(F.bin(v)) - 1).cast("int")).otherwise(F.lit(-1))
