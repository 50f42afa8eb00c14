"""Rebuild the span table from the history of everything that ever changed it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscope.session import scratch_root
from spanscope.sources import tables
from spanscope.sources.export_batches import read_deliveries, split_deliveries
from spanscope.sources.requests import DELETE
from spanscope.sources.spans import normalize_spans
from spanscope.streaming.common import write_attempt

#: Columns that the restored table has beside those of any span table.
HISTORY_COLUMNS = "trace_id string, service_name string, status_code string, arrived_at timestamp"
_TEXTS = ["trace_id", "service_name", "status_code"]


def last_deletions(requests: DataFrame) -> DataFrame:
    """When each tenant was last deleted. Requests without a tenant deleted nothing."""
    asked = requests.where((F.col("method") == "DELETE") & (F.col("route") == DELETE) & (F.col("landscape_token") != ""))
    return asked.groupBy(F.col("landscape_token").alias("landscape")).agg(F.max("requested_at").alias("deleted_at"))


def surviving(arrivals: DataFrame, requests: DataFrame) -> DataFrame:
    """Spans that no deletion of their tenant has removed: those that arrived after the last one.

    A span that arrived at the very time of a deletion is gone. Whatever the
    order of the history, only a tenant's last deletion decides, so spans and
    deletions need not be sorted or replayed one by one.
    """
    kept = F.col("deleted_at").isNull() | (F.col("arrived_at") > F.col("deleted_at"))
    return arrivals.join(last_deletions(requests), "landscape", "left").where(kept).drop("deleted_at")


def restore_spans(
    raw: DataFrame, batches: DataFrame, requests: DataFrame, table: str, quarantine_path: str, ingest_id: str = "restored"
) -> DataFrame:
    """Store every span that the table should hold after its whole history, and read the table back.

    ``raw`` are collected spans, ``batches`` export batches and ``requests`` the
    log of requests, among them tenant deletions. Spans and batches that can't
    be stored go to two quarantines under ``quarantine_path``, named ``spans`` and
    ``batches`` (see :func:`spanscope.sources.tables.read_quarantine`). Restoring
    again under the same ``ingest_id`` replaces the earlier result.
    """
    spark = raw.sparkSession
    scratch_root(spark)
    collected = normalize_spans(raw, keep=[*_TEXTS, "ingested_at"]).withColumnRenamed("ingested_at", "arrived_at")
    collected = collected.withColumns({c: F.coalesce(c, F.lit("")) for c in _TEXTS})
    exported, rejected = split_deliveries(read_deliveries(batches).checkpoint())
    arrivals = collected.unionByName(exported.drop("batch_id"))
    tables.create_span_table(spark, table, HISTORY_COLUMNS)
    tables.write_spans(surviving(arrivals, requests), table, ingest_id)
    write_attempt(tables.split_quarantine(raw)[1], f"{quarantine_path}/spans", 0)
    write_attempt(rejected, f"{quarantine_path}/batches", 0)
    return tables.read_spans(spark, table)
