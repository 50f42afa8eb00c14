"""Error rates on the call graph and the graph between services."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscope.operators.calls import span_calls
from spanscope.plans.all_tenants import communication_graph_all

ERROR_STATUS = "STATUS_CODE_ERROR"


def edge_error_rates(spans: DataFrame) -> DataFrame:
    """Per directed call edge and child commit: calls, failed calls and their share.

    A call failed when the callee span's status is ``STATUS_CODE_ERROR``.
    ``spans`` needs ``status_code``.
    """
    calls = span_calls(spans, extra=("status_code",))
    out = calls.groupBy("landscape", "commit_hash", "source_id", "target_id").agg(
        F.count(F.lit(1)).alias("call_count"),
        F.sum((F.col("status_code") == ERROR_STATUS).cast("long")).alias("error_count"),
    )
    return out.withColumn("error_rate", F.col("error_count") / F.col("call_count"))


def service_graph(spans: DataFrame) -> DataFrame:
    """The merged communication graph with services instead of code objects as vertices.

    Same pairing, metrics and merge rules as the object graph; each span
    stands for its emitting service. ``spans`` needs ``service_name``.
    """
    by_service = spans.withColumn("object_id", F.coalesce(F.col("service_name"), F.lit("")))
    return communication_graph_all(by_service)
