"""Streaming jobs over span and export-batch streams.

Each ``*_query`` function turns a streaming DataFrame into the streaming
result; each ``run_*`` function wires a source, a checkpoint and an
exactly-once sink, processes what is available and returns the stored result
as a batch DataFrame. A stopped job restarts from its checkpoint without
losing or double-counting rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from spanscope.functions import floor_div, span_end, time_bucket
from spanscope.sources import tables
from spanscope.sources.export_batches import SPAN_COLUMNS, parse_export_batches, to_stored_spans
from spanscope.plans.sessions import activity_buckets
from spanscope.sources.spans import normalize_spans
from spanscope.streaming.common import (
    changelog_sink,
    latest_per_key,
    read_attempts,
    run_until_drained,
    write_attempt,
)

LATE_AFTER_US = 600_000_000  # ten minutes, in microseconds


# --- ingestion --------------------------------------------------------------


def _stream_name(checkpoint: str) -> str:
    """A name that a stream keeps across restarts and shares with no other: its checkpoint tells it apart."""
    return f"stream_{hashlib.sha256(checkpoint.encode()).hexdigest()[:16]}"


def _ingest_batch(table: str, quarantine_path: str, name: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        # Reading the source twice costs less than keeping whole rows with their attributes in memory.
        good, bad = tables.split_quarantine(batch)
        tables.write_spans(good, table, f"{name}_{batch_id}")
        write_attempt(bad, quarantine_path, batch_id)

    return write


def run_stream_ingest_spans(
    stream: DataFrame, table: str, checkpoint: str, quarantine_path: str, name: str | None = None
) -> DataFrame:
    """Normalize arriving raw span rows and append them to the stored span table.

    Each micro-batch writes its own ``ingest_id`` (``<name>_<batch id>``)
    with dynamic partition overwrite, so a micro-batch replayed after a
    failure replaces its earlier files instead of doubling rows. Rows without
    a span id go to the quarantine folder. Deleting a tenant later removes
    streamed rows like any other.
    """
    name = name or _stream_name(checkpoint)
    tables.check_ingest_id(name)
    tables.create_span_table(stream.sparkSession, table)
    run_until_drained(
        stream.writeStream.foreachBatch(_ingest_batch(table, quarantine_path, name)).option(
            "checkpointLocation", checkpoint
        )
    )
    return tables.read_spans(stream.sparkSession, table)


def _export_batch(table: str, out: str, quarantine_path: str, name: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        accepted, rejected = parse_export_batches(batch)
        accepted = accepted.persist()
        write_attempt(accepted.select(*SPAN_COLUMNS), out, batch_id)
        tables.write_spans(to_stored_spans(accepted), table, f"{name}_{batch_id}")
        write_attempt(rejected, quarantine_path, batch_id)
        accepted.unpersist()

    return write


def run_stream_ingest_export_batches(
    stream: DataFrame, table: str, out: str, checkpoint: str, quarantine_path: str, name: str | None = None
) -> DataFrame:
    """Parse export requests as they arrive, once per batch id, into the span table.

    Redeliveries are dropped with streaming deduplication on ``batch_id``
    (state keeps one key per batch id, which is what "once per batch id
    however late" requires). Accepted spans are also kept, with their batch
    id, under ``out``; rejected ones go to ``quarantine_path``.
    """
    name = name or _stream_name(checkpoint)
    tables.check_ingest_id(name)
    tables.create_span_table(stream.sparkSession, table)
    once = stream.dropDuplicates(["batch_id"])
    run_until_drained(
        once.writeStream.foreachBatch(_export_batch(table, out, quarantine_path, name)).option(
            "checkpointLocation", checkpoint
        )
    )
    schema = StructType(
        [StructField("batch_id", LongType())]
        + [StructField(c, StringType()) for c in SPAN_COLUMNS[1:7]]
        + [StructField("start_ns", LongType()), StructField("duration_ns", LongType()),
           StructField("commit_hash", StringType())]
    )
    return read_attempts(stream.sparkSession, out, schema).select(*SPAN_COLUMNS)


# --- timelines --------------------------------------------------------------

TIMELINE_SCHEMA = StructType(
    [
        StructField("landscape", StringType()),
        StructField("commit_hash", StringType()),
        StructField("epoch_ns", LongType()),
        StructField("span_count", LongType()),
    ]
)


def span_timeline_query(stream: DataFrame, bucket_ns: int = 10**10) -> DataFrame:
    """Running span count per (tenant, commit, bucket); every late span still counts.

    Without a watermark the state keeps one row per non-empty bucket, the
    price of counting spans however late they arrive.
    """
    spans = normalize_spans(stream, with_attributes=False)
    return spans.groupBy("landscape", "commit_hash", time_bucket("start_ns", bucket_ns).alias("epoch_ns")).agg(
        F.count(F.lit(1)).alias("span_count")
    )


def span_timeline_watermarked_query(stream: DataFrame, bucket_ns: int = 10**10, delay: str = "10 minutes") -> DataFrame:
    """Span timeline over event time with a watermark that bounds state.

    Event time is the span start at microsecond precision, or the span's arrival if
    its start lies after that: a clock that runs ahead must not move the
    watermark past everyone else's spans. State older than the watermark is
    finalized and dropped; spans arriving for it later are ignored. ``bucket_ns``
    must be whole microseconds. A bucket has one count per ``window_ns``, the
    bucket of event time; :func:`run_watermarked_timeline` adds them up.
    """
    if bucket_ns % 1000:
        raise ValueError("bucket_ns must be a whole number of microseconds")
    started = F.timestamp_micros(floor_div(F.col("start_ns"), 1000))
    spans = normalize_spans(stream, keep=["ingested_at"], with_attributes=False).withColumn("event_time", F.least(started, "ingested_at"))
    width = f"{bucket_ns // 1000} microseconds"
    agg = spans.withWatermark("event_time", delay).groupBy(
        "landscape", "commit_hash", time_bucket("start_ns", bucket_ns).alias("epoch_ns"), F.window("event_time", width)
    ).agg(F.count(F.lit(1)).alias("span_count"))
    return agg.select(
        "landscape", "commit_hash", "epoch_ns", (F.unix_micros(F.col("window.start")) * 1000).alias("window_ns"), "span_count"
    )


def run_watermarked_timeline(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Run the watermarked timeline into a changelog folder and return its current counts."""
    schema = StructType([*TIMELINE_SCHEMA.fields, StructField("window_ns", LongType())])
    keys = ["landscape", "commit_hash", "epoch_ns"]
    counts = run_changelog(span_timeline_watermarked_query(stream), out, checkpoint, schema, [*keys, "window_ns"])
    return counts.groupBy(*keys).agg(F.sum("span_count").alias("span_count"))


def run_changelog(query_df: DataFrame, out: str, checkpoint: str, schema: StructType, keys) -> DataFrame:
    """Run an update-mode aggregation into a changelog folder and return its current rows."""
    run_until_drained(
        query_df.writeStream.outputMode("update").foreachBatch(changelog_sink(out)).option(
            "checkpointLocation", checkpoint
        )
    )
    return latest_per_key(query_df.sparkSession, out, schema, keys)


ACTIVITY_BUCKET_SCHEMA = StructType(
    [
        StructField("landscape", StringType()),
        StructField("b", LongType()),
        StructField("lo", LongType()),
        StructField("hi", LongType()),
        StructField("n", LongType()),
    ]
)


def activity_buckets_query(stream: DataFrame) -> DataFrame:
    """Running first start, last start and count per tenant and five-minute bucket.

    Sessions over the whole stream follow from these rows with
    :func:`spanscope.plans.sessions.sessions_from_buckets`; late spans update
    their bucket, so the sessions stay exact.
    """
    return activity_buckets(normalize_spans(stream, with_attributes=False))


# --- arrival monitoring -----------------------------------------------------


def _end_us() -> F.Column:
    # End of a span in whole microseconds, rounded down.
    return floor_div(span_end(), 1000)


def late_spans_query(stream: DataFrame) -> DataFrame:
    """Rows stored more than ten minutes after their span ended, with the lag in microseconds."""
    lag = F.unix_micros("ingested_at") - _end_us()
    return stream.select(
        "landscape_token", "span_id", "start_ns", "duration_ns", "ingested_at", lag.alias("lag_us")
    ).where(F.col("lag_us") > LATE_AFTER_US)


LAG_SCHEMA = StructType(
    [
        StructField("landscape_token", StringType()),
        StructField("hour_start", TimestampType()),
        StructField("row_count", LongType()),
        StructField("late_count", LongType()),
        StructField("max_lag_us", LongType()),
    ]
)


def ingest_lag_query(stream: DataFrame) -> DataFrame:
    """Rows, late rows and worst lag per tenant and arrival hour.

    No watermark: every row counts however the stream is batched or
    ordered. The state holds one small row per tenant and hour.
    """
    lag = F.unix_micros("ingested_at") - _end_us()
    rows = stream.select("landscape_token", "ingested_at", lag.alias("lag"))
    agg = rows.groupBy("landscape_token", F.window("ingested_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum((F.col("lag") > LATE_AFTER_US).cast("long")).alias("late_count"),
        F.max("lag").alias("max_lag_us"),
    )
    return agg.select("landscape_token", F.col("window.start").alias("hour_start"), "row_count", "late_count", "max_lag_us")


# --- deduplication ----------------------------------------------------------

DEDUPE_ORDER = ["ingested_at", "start_ns", "duration_ns", "parent_span_id", "object_id", "entity_id", "func_name", "commit_hash"]

DEDUPE_SCHEMA = StructType(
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
        StructField("ingested_at", TimestampType()),
    ]
)


def dedupe_spans_query(stream: DataFrame) -> DataFrame:
    """First arrival of each (tenant, span id), ties broken by the span's fields.

    A streaming minimum over (arrival time, fields) per key: exact even when
    copies share a micro-batch or an arrival time, with one state row per
    key.
    """
    spans = normalize_spans(stream, keep=("ingested_at",), with_attributes=False)
    best = F.min(F.struct(*DEDUPE_ORDER)).alias("best")
    agg = spans.groupBy("landscape", "span_id").agg(best)
    return agg.select(
        "landscape", "span_id", *[F.col(f"best.{c}").alias(c) for c in DEDUPE_SCHEMA.fieldNames()[2:9]],
        F.col("best.ingested_at").alias("ingested_at"),
    )
