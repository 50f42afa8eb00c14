"""Parse the collector's JSON export requests into canonical spans.

A payload is ``{"resourceSpans":[{"scopeSpans":[{"spans":[...]}]}]}``. It is
parsed with ``from_json`` against a declared schema, and spans are
flattened with ``inline``; times are read as text so that both quoted and
bare integers parse, then validated as whole numbers. A redelivered batch
(same ``batch_id``) counts once: all deliveries of one batch id carry the
same payload, so one delivery per id is kept with a map-side-combined
minimum, never a per-id window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from spanscope.schema import CANONICAL_COLUMNS
from spanscope.session import scratch_root
from spanscope.sources import tables
from spanscope.streaming.common import write_attempt

_VALUE = StructType([StructField("stringValue", StringType())])
_ATTR = StructType([StructField("key", StringType()), StructField("value", _VALUE)])
_SPAN = StructType(
    [
        StructField("traceId", StringType()),
        StructField("spanId", StringType()),
        StructField("parentSpanId", StringType()),
        StructField("name", StringType()),
        StructField("kind", StringType()),
        StructField("startTimeUnixNano", StringType()),
        StructField("endTimeUnixNano", StringType()),
        StructField("attributes", ArrayType(_ATTR)),
        StructField("status", StructType([StructField("code", StringType())])),
    ]
)
PAYLOAD_SCHEMA = StructType(
    [
        StructField(
            "resourceSpans",
            ArrayType(
                StructType(
                    [
                        StructField("resource", StructType([StructField("attributes", ArrayType(_ATTR))])),
                        StructField(
                            "scopeSpans",
                            ArrayType(StructType([StructField("spans", ArrayType(_SPAN))])),
                        )
                    ]
                )
            ),
        )
    ]
)

# Span attributes that become canonical columns.
OBJECT_KEY = "viz.object.id"
ENTITY_KEY = "viz.entity.id"
FUNCTION_KEY = "code.function"
COMMIT_KEY = "vcs.ref.head.revision"
# Resource attribute that names the emitting service.
SERVICE_KEY = "service.name"
# Numbers of the wire format's span states; any other stands for an unset one.
STATUS_CODES = {"1": "STATUS_CODE_OK", "2": "STATUS_CODE_ERROR"}
UNSET = "STATUS_CODE_UNSET"

SPAN_COLUMNS = [
    "batch_id", "landscape", "span_id", "parent_span_id", "object_id", "entity_id",
    "func_name", "start_ns", "duration_ns", "commit_hash",
]


def first_delivery(batches: DataFrame) -> DataFrame:
    """One delivery per batch id: the earliest arrival (ties to the first attempt)."""
    best = F.min(F.struct("received_at", "attempt", "landscape_token", "payload")).alias("d")
    return batches.groupBy("batch_id").agg(best).select(
        "batch_id", F.col("d.landscape_token").alias("landscape_token"), F.col("d.payload").alias("payload"),
        F.col("d.received_at").alias("received_at"),
    )


def _attr(name: str, attributes: str = "s.attributes") -> F.Column:
    vals = F.filter(attributes, lambda a: a["key"] == F.lit(name))
    return F.coalesce(F.try_element_at(vals, F.lit(1))["value"]["stringValue"], F.lit(""))


def _attributes() -> F.Column:
    """All text attributes of a span as a map; of a repeated key the first value counts."""
    named = F.filter(
        F.coalesce(F.col("s.attributes"), F.array()), lambda a: a["key"].isNotNull() & a["value"]["stringValue"].isNotNull()
    )
    keys = F.array_distinct(F.transform(named, lambda a: a["key"]))
    first = F.transform(keys, lambda key: F.filter(named, lambda a: a["key"] == key)[0]["value"]["stringValue"])
    return F.map_from_arrays(keys, first)


def _is_one_object(text: F.Column) -> F.Column:
    """Whether a text is a single JSON object with nothing after it.

    The parser ignores what follows a complete value, so the text is read as
    the first of two elements of an array whose second one marks the end.
    """
    closed = F.from_json(F.concat(F.lit("["), text, F.lit(', {"__end": true}]')), "array<struct<__end: boolean>>")
    return text.rlike(r"^\s*\{") & F.coalesce((F.size(closed) == 2) & closed[1]["__end"], F.lit(False))


def _whole(text: F.Column) -> F.Column:
    # Decimal text of a signed 64-bit integer, else null.
    return F.when(text.rlike(r"^-?[0-9]{1,19}\z"), text.try_cast("bigint"))


def read_deliveries(batches: DataFrame) -> DataFrame:
    """Every span of each distinct batch, with its reason if it can't be stored.

    A batch whose payload is not a JSON object gives one row without a span.
    """
    once = first_delivery(batches)
    parsed = once.withColumn("doc", F.from_json("payload", PAYLOAD_SCHEMA, {"mode": "PERMISSIVE"}))
    valid = _is_one_object(F.col("payload")) & F.col("doc").isNotNull() & F.col("doc.resourceSpans").isNotNull()
    head = ["batch_id", "landscape_token", "received_at", "valid"]
    spans = (
        parsed.withColumn("valid", F.coalesce(valid, F.lit(False)))
        .select(*head, F.explode_outer(F.when(F.col("valid"), F.col("doc.resourceSpans"))).alias("r"))
        .select(*head, _attr(SERVICE_KEY, "r.resource.attributes").alias("service_name"), F.explode_outer("r.scopeSpans").alias("sc"))
        .select(*head, "service_name", F.posexplode_outer("sc.spans").alias("place", "s"))
        .where("place is not null or not valid")
    )
    start = _whole(F.col("s.startTimeUnixNano"))
    end = _whole(F.col("s.endTimeUnixNano"))
    reason = (
        F.when(~F.col("valid"), F.lit("invalid_payload"))
        .when(F.coalesce(F.col("s.spanId"), F.lit("")) == "", F.lit("missing_span_id"))
        .when(start.isNull() | end.isNull(), F.lit("bad_time"))
        .when(end < start, F.lit("end_before_start"))
        .when(F.try_subtract(end, start).isNull(), F.lit("bad_time"))
    )
    return spans.withColumn("reason", reason)


def split_deliveries(spans: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted spans in canonical form and rejected items, from rows of :func:`read_deliveries`."""

    def text(field: str) -> F.Column:
        return F.coalesce(F.col(field), F.lit(""))

    start, end = _whole(F.col("s.startTimeUnixNano")), _whole(F.col("s.endTimeUnixNano"))
    status = F.create_map(*[F.lit(x) for pair in STATUS_CODES.items() for x in pair])
    rejected = spans.where(F.col("reason").isNotNull()).select(
        "batch_id", "landscape_token", F.col("s.spanId").alias("span_id"), "reason"
    )
    accepted = spans.where(F.col("reason").isNull()).select(
        "batch_id",
        F.col("landscape_token").alias("landscape"),
        text("s.spanId").alias("span_id"),
        text("s.parentSpanId").alias("parent_span_id"),
        _attr(OBJECT_KEY).alias("object_id"),
        _attr(ENTITY_KEY).alias("entity_id"),
        _attr(FUNCTION_KEY).alias("func_name"),
        start.alias("start_ns"),
        F.try_subtract(end, start).alias("duration_ns"),
        _attr(COMMIT_KEY).alias("commit_hash"),
        _attributes().alias("attributes"),
        text("s.traceId").alias("trace_id"),
        "service_name",
        F.coalesce(F.try_element_at(status, text("s.status.code")), F.lit(UNSET)).alias("status_code"),
        F.col("received_at").alias("arrived_at"),
    )
    return accepted, rejected


def parse_export_batches(batches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted canonical spans (with ``batch_id``) and rejected items with a reason.

    Rejections: ``invalid_payload`` for a batch whose payload is not a JSON
    object (the whole batch), ``missing_span_id``, ``bad_time`` for a time
    that is not an integer or a duration beyond 64 bits,
    ``end_before_start``. One row per accepted span of each distinct batch id;
    a span repeated inside a payload stays repeated. Accepted spans also have
    their trace, service, status and the time at which their batch arrived.
    """
    return split_deliveries(read_deliveries(batches))


def to_stored_spans(accepted: DataFrame) -> DataFrame:
    """Accepted export spans in the stored table's canonical form, with all their attributes."""
    return accepted.select(*CANONICAL_COLUMNS, "attributes")


def ingest_export_batches(
    batches: DataFrame, table: str, ingest_id: str = "export", quarantine_path: str | None = None
) -> DataFrame:
    """Parse export batches, store the accepted spans in the span table, and return them.

    Payloads are parsed once, into the checkpoint folder. Rejected payloads
    and spans are kept with their reason in ``quarantine_path`` when it is
    given (see :func:`spanscope.sources.tables.read_quarantine`). Ingesting again
    under the same id replaces the spans and the quarantine.
    """
    scratch_root(batches.sparkSession)
    accepted, rejected = split_deliveries(read_deliveries(batches).checkpoint())
    tables.write_spans(to_stored_spans(accepted), table, ingest_id)
    if quarantine_path is not None:
        write_attempt(rejected, f"{quarantine_path}/{ingest_id}", 0)
    return accepted.select(*SPAN_COLUMNS)
