"""Traces as export requests in the collector's JSON format: backups that the collector's own input reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscope.sources.export_batches import ENTITY_KEY, FUNCTION_KEY, OBJECT_KEY, PAYLOAD_SCHEMA, SERVICE_KEY, STATUS_CODES


def _text(column: str) -> F.Column:
    return F.coalesce(F.col(column), F.lit(""))


def _attribute(key, value) -> F.Column:
    return F.struct(F.lit(key).alias("key") if isinstance(key, str) else key.alias("key"), F.struct(value.alias("stringValue")).alias("value"))


def _span() -> F.Column:
    """A raw span row as the format has it; the columns of object, entity and function overrule its attributes."""
    columns = {OBJECT_KEY: "object_id", ENTITY_KEY: "entity_id", FUNCTION_KEY: "func_name"}
    others = F.filter(F.map_entries("attributes"), lambda a: ~a["key"].isin(*columns))
    attributes = F.concat(
        F.array(*[_attribute(key, _text(column)) for key, column in columns.items()]),
        F.transform(F.coalesce(others, F.array()), lambda a: _attribute(a["key"], F.coalesce(a["value"], F.lit("")))),
    )
    end = F.col("start_ns").cast("decimal(20,0)") + F.col("duration_ns").cast("decimal(20,0)")
    code = F.lit(0)
    for number, name in STATUS_CODES.items():
        code = F.when(F.col("status_code") == name, F.lit(int(number))).otherwise(code)
    return F.struct(
        _text("trace_id").alias("traceId"), F.col("span_id").alias("spanId"), _text("parent_span_id").alias("parentSpanId"),
        _text("span_name").alias("name"), _text("span_kind").alias("kind"),
        F.col("start_ns").cast("string").alias("startTimeUnixNano"), end.cast("string").alias("endTimeUnixNano"),
        attributes.alias("attributes"), F.struct(code.alias("code"), F.col("status_message").alias("message")).alias("status"),
    )


def trace_requests(raw: DataFrame) -> DataFrame:
    """One export request per tenant and trace: ``landscape``, ``trace_id``, ``span_count``, ``payload``.

    ``raw`` are spans as collected. Rows without a span id are left out, repeated
    ones stay. Spans of one service share a resource. A document holds a whole
    trace, so a trace has to fit in memory.
    """
    # Dealt out once, by ranges: a trace comes together, and a tenant's traces lie side by side for whoever writes them.
    placed = raw.where(F.col("span_id") != "").withColumn("landscape", F.col("landscape_token")).withColumn("trace_id", _text("trace_id"))
    spans = placed.repartitionByRange("landscape", "trace_id").select("landscape", "trace_id", _text("service_name").alias("service"), _span().alias("span"))
    services = spans.groupBy("landscape", "trace_id", "service").agg(F.collect_list("span").alias("spans"))
    resource = F.struct(
        F.struct(F.array(_attribute(SERVICE_KEY, F.col("service"))).alias("attributes")).alias("resource"),
        F.array(F.struct("spans")).alias("scopeSpans"),
    )
    traces = services.groupBy("landscape", "trace_id").agg(
        F.sum(F.size("spans")).alias("span_count"), F.collect_list(resource).alias("resourceSpans")
    )
    return traces.select("landscape", "trace_id", "span_count", F.to_json(F.struct("resourceSpans")).alias("payload"))


def write_archive(requests: DataFrame, path: str) -> None:
    """Write export requests to a new folder as gzipped text, one per line, in one folder per tenant.

    Spark escapes tenant names in folder names, so they may hold any character.
    """
    lines = requests.select("landscape", F.col("payload").alias("value"))
    lines.write.mode("errorifexists").partitionBy("landscape").text(path, compression="gzip")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The export requests of an archive, with the columns of :func:`trace_requests`."""
    lines = spark.read.schema("value string, landscape string").text(path)
    spans = F.flatten(F.flatten(F.transform(F.from_json("value", PAYLOAD_SCHEMA)["resourceSpans"], lambda r: r["scopeSpans"]["spans"])))
    return lines.select(
        F.coalesce("landscape", F.lit("")).alias("landscape"), spans[0]["traceId"].alias("trace_id"),
        F.size(spans).cast("long").alias("span_count"), F.col("value").alias("payload"),
    )
