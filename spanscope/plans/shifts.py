"""When a call edge began to carry a clearly larger or smaller part of its tenant's calls.

An edge's history is divided into periods of steady share. More periods fit
the counts better but each costs a fixed penalty; the cheapest division wins.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanscope.functions import time_bucket
from spanscope.operators.calls import span_calls
from spanscope.session import scratch_root

HOUR_NS = 3600 * 10**9
_EDGE = ["landscape", "source_id", "target_id"]


def steady_periods(calls: np.ndarray, total: np.ndarray, penalty: float) -> list[int]:
    """Where to cut a series so that the periods' cost is least.

    ``calls`` and ``total`` are running sums at every possible cut, the series' ends
    included. A period with s of w calls costs ``penalty - 2 * s * ln(s / w)``. Returns
    the positions of all cuts with both ends. Of equally cheap divisions, the
    one with the fewest periods wins, then the one whose periods start earliest.
    """
    last = len(calls) - 1
    rest, periods, following = np.zeros(last + 1), np.zeros(last + 1, dtype=int), np.zeros(last + 1, dtype=int)
    ends = np.array([last])
    for start in range(last - 1, -1, -1):
        s, w = calls[ends] - calls[start], total[ends] - total[start]
        cost = 2 * s * np.log(w / np.maximum(s, 1)) + rest[ends]
        equal = 1e-12 * (1 + cost.min())  # sums that differ only by rounding
        near = np.flatnonzero(cost <= cost.min() + equal)
        best = near[np.lexsort((ends[near], periods[ends[near]]))[0]]
        rest[start], periods[start], following[start] = cost[best] + penalty, periods[ends[best]] + 1, ends[best]
        # A cut at ``start`` never makes a period dearer, so ends that already cost more than it are out.
        ends = np.append(ends[cost <= rest[start] + equal], start)
    cuts = [0]
    while cuts[-1] != last:
        cuts.append(int(following[cuts[-1]]))
    return cuts


def _divide(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Periods of each edge, whose arrays describe the slots in which it has calls."""
    for frame in frames:
        rows = []
        for edge in frame.itertuples(index=False):
            # The best cuts never lie between two slots without calls.
            slot = np.concatenate([[0], edge.slot, edge.slot + 1, [edge.slots]])
            starts = np.concatenate([[edge.first_ns], edge.slot_ns, edge.next_ns, [0]])
            total = np.concatenate([[0], edge.before, edge.before + edge.total, [edge.tenant_calls]])
            done = np.cumsum(edge.calls)
            calls = np.concatenate([[0], done - edge.calls, done, [done[-1]]])
            slot, kept = np.unique(slot, return_index=True)
            starts, total, calls = starts[kept], total[kept], calls[kept]
            cuts = steady_periods(calls, total, 3 * np.log(edge.slots))
            for a, b in zip(cuts, cuts[1:]):
                s, w = int(calls[b] - calls[a]), int(total[b] - total[a])
                rows.append((edge.landscape, edge.source_id, edge.target_id, int(starts[a]), int(slot[b] - slot[a]), s, w, s / w))
        yield pd.DataFrame(rows, columns=[*_EDGE, "period_start_ns", "slot_count", "call_count", "tenant_calls", "call_share"])


def edge_traffic_shifts(spans: DataFrame, slot_ns: int = HOUR_NS) -> DataFrame:
    """Periods of steady share of every directed call edge, over all commits.

    Time is divided into slots; those without any call of the tenant don't
    count. An edge without a shift has one row. Tasks see one number per edge and slot
    with calls, never single calls, so their memory grows only with the
    length of the history.
    """
    scratch_root(spans.sparkSession)
    counts = span_calls(spans).groupBy(*_EDGE, time_bucket("start_ns", slot_ns).alias("slot_ns")).agg(F.count("*").alias("calls")).checkpoint()
    tenant = Window.partitionBy("landscape")
    order = tenant.orderBy("slot_ns")
    slots = counts.groupBy("landscape", "slot_ns").agg(F.sum("calls").alias("total")).select(
        "landscape",
        "slot_ns",
        "total",
        (F.row_number().over(order) - 1).cast("long").alias("slot"),
        F.coalesce(F.sum("total").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.coalesce(F.lead("slot_ns").over(order), F.lit(0)).alias("next_ns"),
        F.count("*").over(tenant).alias("slots"),
        F.sum("total").over(tenant).alias("tenant_calls"),
        F.min("slot_ns").over(tenant).alias("first_ns"),
    )
    series = ["slot", "slot_ns", "next_ns", "before", "total", "calls"]
    edges = counts.join(slots, ["landscape", "slot_ns"]).groupBy(*_EDGE, "slots", "tenant_calls", "first_ns").agg(F.sort_array(F.collect_list(F.struct(*series))).alias("points"))
    edges = edges.select(*_EDGE, "slots", "tenant_calls", "first_ns", *[F.col(f"points.{c}").alias(c) for c in series])
    schema = "landscape string, source_id string, target_id string, period_start_ns long, slot_count long, call_count long, tenant_calls long, call_share double"
    return edges.mapInPandas(_divide, schema)
