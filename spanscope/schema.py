"""Span schemas shared by every job.

The raw schema is the layout the span collector stores; the canonical schema
is what every query reads. Both are declared, never inferred, so tenant tokens
such as ``007`` and ``7`` always stay distinct text.
"""

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Span attribute that carries the code revision a span was recorded under.
COMMIT_ATTRIBUTE = "vcs.ref.head.revision"

RAW_SPAN_SCHEMA = StructType(
    [
        StructField("landscape_token", StringType()),
        StructField("trace_id", StringType()),
        StructField("span_id", StringType()),
        StructField("parent_span_id", StringType()),
        StructField("span_name", StringType()),
        StructField("span_kind", StringType()),
        StructField("service_name", StringType()),
        StructField("object_id", StringType()),
        StructField("entity_id", StringType()),
        StructField("func_name", StringType()),
        StructField("start_ns", LongType()),
        StructField("duration_ns", LongType()),
        StructField("status_code", StringType()),
        StructField("status_message", StringType()),
        StructField("attributes", MapType(StringType(), StringType())),
        StructField("ingested_at", TimestampType()),
    ]
)

# Text columns of the canonical schema; none of them is ever null.
KEY_TEXT_COLUMNS = ["span_id", "parent_span_id", "object_id", "entity_id", "func_name"]

CANONICAL_COLUMNS = [
    "landscape",
    "span_id",
    "parent_span_id",
    "object_id",
    "entity_id",
    "func_name",
    "start_ns",
    "duration_ns",
    "commit_hash",
]

CANONICAL_SPAN_SCHEMA = StructType(
    [
        StructField("landscape", StringType()),
        StructField("span_id", StringType()),
        StructField("parent_span_id", StringType()),
        StructField("object_id", StringType()),
        StructField("entity_id", StringType()),
        StructField("func_name", StringType()),
        StructField("start_ns", LongType()),
        StructField("duration_ns", LongType()),
        StructField("commit_hash", StringType()),
        StructField("attributes", MapType(StringType(), StringType())),
    ]
)

EXPORT_BATCH_SCHEMA = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("landscape_token", StringType()),
        StructField("received_at", TimestampType()),
        StructField("attempt", IntegerType()),
        StructField("content_type", StringType()),
        StructField("payload", StringType()),
    ]
)

API_REQUEST_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("requested_at", TimestampType()),
        StructField("method", StringType()),
        StructField("route", StringType()),
        StructField("landscape_token", StringType()),
        StructField("source_id", StringType()),
        StructField("target_id", StringType()),
        StructField("query_string", StringType()),
        StructField("client_id", StringType()),
    ]
)

API_RESPONSE_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("status", IntegerType()),
        StructField("duration_us", LongType()),
    ]
)

LANDSCAPE_SCHEMA = StructType(
    [
        StructField("landscape_token", StringType()),
        StructField("alias", StringType()),
        StructField("owner_id", StringType()),
        StructField("created_at", TimestampType()),
        StructField("shared", BooleanType()),
    ]
)
