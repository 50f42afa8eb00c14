"""Per-tenant inventories and data-quality profiles of the span table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanscope.functions import log2_bucket, span_end

ERROR_STATUS = "STATUS_CODE_ERROR"


def _is_root() -> F.Column:
    return (F.col("parent_span_id") == "").cast("long")


def landscape_overview(spans: DataFrame, landscapes: DataFrame) -> DataFrame:
    """One row per tenant with spans: volume, traces, commits, objects, roots, time range.

    ``spans`` needs ``trace_id``. The registry's alias is attached by an
    exact token match; tenants missing from the registry keep a null alias.
    The registry is small, so adaptive execution broadcasts it once its
    measured size allows; no size is assumed here.
    """
    stats = spans.groupBy("landscape").agg(
        F.count(F.lit(1)).alias("span_count"),
        F.count_distinct("trace_id").alias("trace_count"),
        F.count_distinct(F.when(F.col("commit_hash") != "", F.col("commit_hash"))).alias("commit_count"),
        F.count_distinct("object_id").alias("object_count"),
        F.sum(_is_root()).alias("root_count"),
        F.min("start_ns").alias("first_start_ns"),
        F.max("start_ns").alias("last_start_ns"),
    )
    registry = landscapes.select(F.col("landscape_token").alias("landscape"), "alias")
    return stats.join(registry, "landscape", "left").select(
        "landscape", "alias", "span_count", "trace_count", "commit_count",
        "object_count", "root_count", "first_start_ns", "last_start_ns",
    )


def commit_inventory(spans: DataFrame) -> DataFrame:
    """Every revision seen per tenant (``''`` included) with volume and active range."""
    return spans.groupBy("landscape", "commit_hash").agg(
        F.count(F.lit(1)).alias("span_count"),
        F.sum(_is_root()).alias("root_count"),
        F.count_distinct("object_id").alias("object_count"),
        F.min("start_ns").alias("first_start_ns"),
        F.max("start_ns").alias("last_start_ns"),
    )


def entry_points(spans: DataFrame) -> DataFrame:
    """Root spans per (tenant, commit, object, function): how often and how long they ran."""
    return spans.where(F.col("parent_span_id") == "").groupBy(
        "landscape", "commit_hash", "object_id", "func_name"
    ).agg(
        F.count(F.lit(1)).alias("root_count"),
        F.sum("duration_ns").alias("execution_time"),
        F.min("start_ns").alias("first_start_ns"),
        F.max("start_ns").alias("last_start_ns"),
    )


def function_hotspots(spans: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` functions of each tenant with the most execution time, all commits together.

    Spans are first reduced to one row per (tenant, object, entity,
    function); only those rows are ranked, so the window never sees raw
    span volume.
    """
    per_fn = spans.groupBy("landscape", "object_id", "entity_id", "func_name").agg(
        F.count(F.lit(1)).alias("call_count"),
        F.sum("duration_ns").alias("execution_time"),
    )
    w = Window.partitionBy("landscape").orderBy(
        F.col("execution_time").desc(), F.col("call_count").desc(),
        "object_id", "entity_id", "func_name",
    )
    ranked = per_fn.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(
        "landscape", F.col("rank").cast("int").alias("rank"), "object_id", "entity_id",
        "func_name", "call_count", "execution_time",
    )


def duration_histogram(spans: DataFrame) -> DataFrame:
    """Spans per (tenant, object, power-of-two duration bucket); 0 goes to bucket -1."""
    return spans.groupBy(
        "landscape", "object_id", log2_bucket("duration_ns").alias("log2_bucket")
    ).agg(F.count(F.lit(1)).alias("span_count"))


def trace_summaries(spans: DataFrame) -> DataFrame:
    """One searchable row per (tenant, trace): extent, size, services and errors.

    ``spans`` needs ``trace_id``, ``service_name`` and ``status_code``.
    """
    out = spans.groupBy("landscape", "trace_id").agg(
        F.count(F.lit(1)).alias("span_count"),
        F.min("start_ns").alias("first_start_ns"),
        F.max(span_end()).alias("last_end_ns"),
        F.count_distinct("service_name").alias("service_count"),
        F.sum((F.col("status_code") == ERROR_STATUS).cast("long")).alias("error_count"),
    )
    return out.select(
        "landscape", "trace_id", "span_count", "first_start_ns", "last_end_ns",
        (F.col("last_end_ns") - F.col("first_start_ns")).alias("wall_ns"),
        "service_count", "error_count",
    )


def attribute_key_profile(raw: DataFrame) -> DataFrame:
    """Per (tenant, attribute key): rows having it, distinct and empty values, longest value.

    Reads every raw row, including repeats and rows without a span id.
    Lengths count Unicode code points; null values are neither distinct
    values nor lengths.
    """
    entries = raw.select("landscape_token", F.explode("attributes").alias("key", "value"))
    return entries.groupBy("landscape_token", "key").agg(
        F.count(F.lit(1)).alias("span_count"),
        F.count_distinct("value").alias("distinct_values"),
        F.sum((F.col("value") == "").cast("long")).alias("empty_count"),
        F.max(F.char_length("value")).cast("bigint").alias("max_value_chars"),
    ).select(
        "landscape_token", "key", "span_count", "distinct_values",
        F.coalesce("empty_count", F.lit(0)).alias("empty_count"), "max_value_chars",
    )


def unknown_tenants(raw_spans: DataFrame, requests: DataFrame, landscapes: DataFrame) -> DataFrame:
    """Non-empty tokens in spans or requests that the registry lacks, with row counts.

    Tokens compare exactly: ``sandbox `` is not ``sandbox``.
    """
    span_rows = raw_spans.groupBy("landscape_token").agg(F.count(F.lit(1)).alias("span_rows"))
    request_rows = requests.groupBy("landscape_token").agg(F.count(F.lit(1)).alias("request_rows"))
    seen = span_rows.join(request_rows, "landscape_token", "full_outer")
    known = landscapes.select("landscape_token")
    return (
        seen.where(F.col("landscape_token") != "")
        .join(known, "landscape_token", "left_anti")
        .select(
            "landscape_token",
            F.coalesce("span_rows", F.lit(0)).alias("span_rows"),
            F.coalesce("request_rows", F.lit(0)).alias("request_rows"),
        )
    )


def cross_tenant_span_reuse(raw_spans: DataFrame) -> DataFrame:
    """Span ids stored under two or more tenants, with those tenants sorted bytewise.

    ``collect_set`` deduplicates map-side, so a span id repeated many times
    still ships at most one entry per tenant and task.
    """
    keyed = raw_spans.where(F.coalesce(F.col("span_id"), F.lit("")) != "")
    per_id = keyed.groupBy("span_id").agg(F.collect_set("landscape_token").alias("tenants"))
    return per_id.where(F.size("tenants") >= 2).select(
        "span_id", F.size("tenants").cast("bigint").alias("tenant_count"),
        F.array_sort("tenants").alias("tenants"),
    )


def span_health(raw_spans: DataFrame) -> DataFrame:
    """Per tenant: rows, empty ids, distinct spans, repeats, roots and orphans.

    Orphans are rows whose non-empty parent id names no span id of the same
    tenant, found with an anti join against the tenant's distinct span ids.
    """
    rows = raw_spans.select(
        "landscape_token",
        F.coalesce("span_id", F.lit("")).alias("span_id"),
        F.coalesce("parent_span_id", F.lit("")).alias("parent_span_id"),
    )
    keyed = rows.where(F.col("span_id") != "")
    ids = keyed.select("landscape_token", F.col("span_id").alias("parent_span_id")).distinct()
    orphans = (
        keyed.where(F.col("parent_span_id") != "")
        .join(ids, ["landscape_token", "parent_span_id"], "left_anti")
        .groupBy("landscape_token")
        .agg(F.count(F.lit(1)).alias("orphan_rows"))
    )
    base = rows.groupBy("landscape_token").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum((F.col("span_id") == "").cast("long")).alias("empty_id_rows"),
        F.count_distinct(F.when(F.col("span_id") != "", F.col("span_id"))).alias("distinct_spans"),
        F.sum(((F.col("span_id") != "") & (F.col("parent_span_id") == "")).cast("long")).alias("root_rows"),
    )
    return base.join(orphans, "landscape_token", "left").select(
        "landscape_token", "row_count", "empty_id_rows", "distinct_spans",
        (F.col("row_count") - F.col("empty_id_rows") - F.col("distinct_spans")).alias("repeated_rows"),
        "root_rows", F.coalesce("orphan_rows", F.lit(0)).alias("orphan_rows"),
    )
