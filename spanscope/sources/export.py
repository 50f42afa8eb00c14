"""JSON documents in the service's wire format, and folder sinks for them.

Epoch nanoseconds are written as quoted decimal strings so that clients
reading JSON numbers as doubles keep every digit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LONG_MAX_TEXT = str(2**63 - 1)
LONG_MIN_TEXT = str(-(2**63))


def _grouped(df: DataFrame, keys: Sequence[str], *aggs: Column) -> DataFrame:
    keys = list(keys)
    return df.groupBy(*keys).agg(*aggs) if keys else df.agg(*aggs)


def timeline_entries(timeline: DataFrame) -> Column:
    """Aggregate: the timeline's buckets as ``{epochNano, spanCount}`` structs, ascending."""
    items = F.array_sort(F.collect_list(F.struct("epoch_ns", "span_count")))
    return F.transform(
        items,
        lambda x: F.struct(
            x["epoch_ns"].cast("string").alias("epochNano"), x["span_count"].alias("spanCount")
        ),
    )


def timeline_json(timeline: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """One JSON array per key group (one row without keys): buckets in ascending order.

    A timeline holds one row per non-empty bucket, so the array is bounded
    by the time range, not by span volume. Empty input gives ``[]``.
    """
    return _grouped(timeline, keys, F.to_json(timeline_entries(timeline)).alias("json"))


def summary_document(graph: DataFrame) -> list[Column]:
    """Aggregates building the nested graph summary document's fields."""
    comm = F.struct(
        F.col("id"),
        F.col("name"),
        F.col("source_id").alias("sourceEntityKey"),
        F.col("target_id").alias("targetEntityKey"),
        F.col("is_bidirectional").alias("isBidirectional"),
        F.col("from_ns").cast("string").alias("fromUnixNano"),
        F.col("to_ns").cast("string").alias("toUnixNano"),
        F.struct(
            F.col("request_count").alias("requestCount"),
            F.col("function_count").alias("functionCount"),
            F.col("execution_time").alias("executionTime"),
        ).alias("metrics"),
    )

    def rng(c: str) -> Column:
        return F.struct(
            F.min(F.col(c).cast("double")).alias("min"), F.max(F.col(c).cast("double")).alias("max")
        )

    metrics = F.when(
        F.count(F.lit(1)) > 0,
        F.create_map(
            F.lit("requestCount"), rng("request_count"),
            F.lit("functionCount"), rng("function_count"),
            F.lit("executionTime"), rng("execution_time"),
        ),
    ).otherwise(F.create_map().cast("map<string,struct<min:double,max:double>>"))
    return [
        F.collect_list(comm).alias("communications"),
        F.coalesce(F.min("from_ns").cast("string"), F.lit(LONG_MAX_TEXT)).alias("fromUnixNano"),
        F.coalesce(F.max("to_ns").cast("string"), F.lit(LONG_MIN_TEXT)).alias("toUnixNano"),
        metrics.alias("metrics"),
    ]


def summary_struct(graph: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Per key group, the summary document as a struct column ``doc``."""
    parts = summary_document(graph)
    agg = _grouped(graph, keys, *parts)
    return agg.select(
        *keys, F.struct("communications", "fromUnixNano", "toUnixNano", "metrics").alias("doc")
    )


def summary_json(graph: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The nested graph summary as JSON text; an empty graph gets sentinel bounds.

    The document lists every edge, so it suits a tenant's graph (bounded by
    its objects squared); the flat summaries serve whole-table analysis.
    """
    docs = summary_struct(graph, keys)
    return docs.select(*keys, F.to_json("doc").alias("json"))


def function_calls_json(calls: DataFrame) -> DataFrame:
    """The per-function breakdown of one edge as a JSON array (``[]`` when empty)."""
    item = F.struct(
        F.col("id"), F.col("name"), F.col("is_forward").alias("isForward"),
        F.col("call_count").alias("callCount"), F.col("execution_time").alias("executionTime"),
    )
    return calls.agg(F.to_json(F.collect_list(item)).alias("json"))


def write_documents(docs: DataFrame, path: str, key: str = "commitHash") -> None:
    """Write per-(tenant, commit) JSON documents as text, one folder per tenant.

    ``docs`` has ``landscape``, ``commit_hash`` and ``json``. Each line is
    ``{"commitHash": ..., "document": <json>}``. Spark escapes tenant names
    in folder names, so any characters are safe; folders never depend on
    the commit, whose empty value could not name a folder.
    """
    head = F.to_json(F.struct(F.col("commit_hash").alias(key)))
    line = F.concat(
        F.regexp_replace(head, r"\}$", ""), F.lit(',"document":'), F.col("json"), F.lit("}")
    )
    out = docs.select("landscape", line.alias("value"))
    out.hint("rebalance", "landscape").write.mode("errorifexists").partitionBy("landscape").text(path)


def read_documents(spark: SparkSession, path: str, key: str = "commitHash") -> DataFrame:
    """Read documents written by :func:`write_documents` back as (landscape, commit_hash, json)."""
    raw = spark.read.schema("value string, landscape string").text(path)
    return raw.select(
        F.coalesce("landscape", F.lit("")).alias("landscape"),
        F.get_json_object("value", f"$.{key}").alias("commit_hash"),
        F.get_json_object("value", "$.document").alias("json"),
    )
