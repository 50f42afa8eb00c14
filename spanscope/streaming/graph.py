"""Communication graphs kept current from a span stream.

Parents and children may arrive in any order, and a parent may start at any
time, so every span has to be kept. Each micro-batch stores its spans in a
folder, then joins them with each other and with all stored before: new
children meet all parents, earlier children only the new parents, so each pair
is found exactly once. These are ordinary joins over files, which need neither
memory for all spans nor a state store.

Each micro-batch's new calls are rolled up once, into additive partial aggregates
(counts, sums, minima, maxima per edge and, as far as the results need them, per
function and minute) stored under the micro-batch id; readers keep one attempt
per micro-batch, so a replayed micro-batch is counted once. All results follow
from such partials, so the calls are neither kept nor read again; distinct
function counts stay exact because the function name is part of the partial key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from spanscope.functions import span_end, time_bucket
from spanscope.operators.calls import span_calls
from spanscope.operators.edges import GRAPH_COLUMNS, merge_directions
from spanscope.sources.spans import normalize_spans
from spanscope.streaming.common import count_batches, read_attempts, run_until_drained, write_attempt

SCOPE = ["landscape", "commit_hash"]
EDGE = [*SCOPE, "source_id", "target_id"]
#: What partials can tell apart beyond the edge: the called function, its name, and the minute of the call.
DETAILS = ("entity_id", "func_name", "minute_ns")
MINUTE_NS = 6 * 10**10
HOUR_NS = 36 * 10**11


_SPANS = StructType(
    [StructField(c, StringType()) for c in ("landscape", "commit_hash", "span_id", "parent_span_id", "object_id", "entity_id", "func_name")]
    + [StructField("start_ns", LongType()), StructField("duration_ns", LongType())]
)


def new_calls(batch: DataFrame, out: str, batch_id: int) -> DataFrame:
    """Store the raw spans of a micro-batch under ``out``; return the calls that they complete."""
    write_attempt(normalize_spans(batch, with_attributes=False).select(_SPANS.fieldNames()), out, batch_id)
    stored = read_attempts(batch.sparkSession, out, _SPANS)
    arrived = stored.where(F.col("micro_batch") == batch_id)
    if batch_id == 0:
        return span_calls(arrived)
    known = stored.where(F.col("micro_batch") <= batch_id)
    earlier = stored.where(F.col("micro_batch") < batch_id)
    return span_calls(known, arrived).unionByName(span_calls(arrived, earlier))


def rollup_writer(out: str, details: Sequence[str] = DETAILS):
    """A ``foreachBatch`` function storing the rollup of one micro-batch's calls, per edge and ``details``, under ``out``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        calls = batch.withColumn("minute_ns", time_bucket("start_ns", MINUTE_NS))
        rollup = calls.groupBy(*EDGE, *details).agg(
            F.count(F.lit(1)).alias("n"), F.sum("duration_ns").alias("t"),
            F.min("start_ns").alias("lo"), F.max(span_end()).alias("hi"),
        )
        write_attempt(rollup, f"{out}/calls", batch_id)

    return write


def run_call_rollups(stream: DataFrame, out: str, checkpoint: str, details: Sequence[str] = DETAILS) -> None:
    """Maintain the partial call rollup under ``out`` from a raw span stream.

    Fewer ``details`` make smaller partials, which serve only the results that
    need no others. A stream keeps its details across restarts.
    """
    write = rollup_writer(out, details)

    def roll_up(batch: DataFrame, batch_id: int) -> None:
        write(new_calls(batch, f"{out}/spans", batch_id), batch_id)

    run_until_drained(stream.writeStream.foreachBatch(roll_up).option("checkpointLocation", checkpoint))


def _read(spark: SparkSession, out: str) -> DataFrame:
    return read_attempts(spark, f"{out}/calls").drop("micro_batch")


def graph_from_rollups(spark: SparkSession, out: str) -> DataFrame:
    """The merged communication graph of every tenant and commit from the stored partials."""
    per_fn = _read(spark, out).groupBy(*EDGE, "func_name").agg(
        F.sum("n").alias("n"), F.sum("t").alias("t"), F.min("lo").alias("lo"), F.max("hi").alias("hi")
    )
    edges = per_fn.groupBy(*EDGE).agg(
        F.sum("n").alias("request_count"), F.count(F.lit(1)).alias("function_count"),
        F.sum("t").alias("execution_time"), F.min("lo").alias("from_ns"), F.max("hi").alias("to_ns"),
    )
    return merge_directions(edges, SCOPE).select(*SCOPE, *GRAPH_COLUMNS)


def function_calls_from_rollups(spark: SparkSession, out: str) -> DataFrame:
    """Per merged edge, the callee functions of calls in either direction."""
    graph = graph_from_rollups(spark, out).select(
        *SCOPE, F.col("source_id").alias("edge_source"), F.col("target_id").alias("edge_target")
    )
    per_fn = _read(spark, out).groupBy(*EDGE, "entity_id", "func_name").agg(
        F.sum("n").alias("call_count"), F.sum("t").alias("execution_time")
    )
    lo, hi = F.least("source_id", "target_id"), F.greatest("source_id", "target_id")
    calls = per_fn.withColumn("pair_lo", lo).withColumn("pair_hi", hi)
    edges = graph.withColumn("pair_lo", F.least("edge_source", "edge_target")).withColumn(
        "pair_hi", F.greatest("edge_source", "edge_target")
    )
    joined = calls.join(edges, [*SCOPE, "pair_lo", "pair_hi"], "inner").where(
        ((F.col("source_id") == F.col("edge_source")) & (F.col("target_id") == F.col("edge_target")))
        | ((F.col("source_id") == F.col("edge_target")) & (F.col("target_id") == F.col("edge_source")))
    )
    out_df = joined.groupBy(*SCOPE, "edge_source", "edge_target", "entity_id", "target_id", "func_name").agg(
        F.sum("call_count").alias("call_count"), F.sum("execution_time").alias("execution_time")
    )
    return out_df.select(
        *SCOPE, F.col("edge_source").alias("source_id"), F.col("edge_target").alias("target_id"),
        F.col("entity_id").alias("id"), F.col("func_name").alias("name"),
        (F.col("target_id") == F.col("edge_target")).alias("is_forward"), "call_count", "execution_time",
    )


def edge_window_counts_from_rollups(spark: SparkSession, out: str) -> DataFrame:
    """Calls and callee time per directed edge and one-minute window of the child's start."""
    partials = _read(spark, out).withColumnRenamed("minute_ns", "window_start_ns")
    columns = [*EDGE, "window_start_ns", F.col("n").alias("call_count"), F.col("t").alias("execution_time")]
    # The partials of a single micro-batch are already the result, unless they tell functions apart.
    # Counted after the partials were listed, so that a micro-batch ending meanwhile can't slip in.
    if {"entity_id", "func_name"}.isdisjoint(partials.columns) and count_batches(spark, f"{out}/calls") == 1:
        return partials.select(*columns)
    return partials.groupBy(*EDGE, "window_start_ns").agg(F.sum("n").alias("n"), F.sum("t").alias("t")).select(*columns)


def graph_windows_from_rollups(spark: SparkSession, out: str) -> DataFrame:
    """The merged graph of every tenant and commit per one-hour window of the child's start."""
    keys = [*SCOPE, "window_start_ns"]
    hours = _read(spark, out).withColumn("window_start_ns", time_bucket("minute_ns", HOUR_NS))
    per_fn = hours.groupBy(*keys, "source_id", "target_id", "func_name").agg(
        F.sum("n").alias("n"), F.sum("t").alias("t"), F.min("lo").alias("lo"), F.max("hi").alias("hi")
    )
    edges = per_fn.groupBy(*keys, "source_id", "target_id").agg(
        F.sum("n").alias("request_count"), F.count(F.lit(1)).alias("function_count"),
        F.sum("t").alias("execution_time"), F.min("lo").alias("from_ns"), F.max("hi").alias("to_ns"),
    )
    return merge_directions(edges, keys).select(*keys, *GRAPH_COLUMNS)
