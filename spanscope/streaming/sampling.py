"""Thin out arriving traces before they are stored, whole traces at a time.

Rows wait in a folder until their trace can be judged. Every micro-batch
judges what is due, writes the kept rows, and passes on the rest to the next one.
Traces are judged by earliest times, which are partial aggregates, so a
huge trace never lands in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from spanscope.plans.failures import FAILED
from spanscope.session import scratch_root
from spanscope.streaming.common import COMPLETED, read_attempts, run_until_drained, write_attempt

DROPPED = "dropped"
_VERDICTS = StructType([StructField(c, StringType()) for c in ("landscape_token", "trace_id", "keep_reason")])


@dataclass(frozen=True)
class SamplingRules:
    """A trace is judged by its rows that arrive less than ``watch_seconds`` after its first.

    It is kept if one of them failed, if one took ``slow_ns`` or longer, or if
    its hexadecimal id sorts before ``share_below``: "1a" keeps about a tenth.
    """

    watch_seconds: int = 600
    slow_ns: int = 10**9
    share_below: str = "1a"


def judge_traces(rows: DataFrame, rules: SamplingRules = SamplingRules()) -> DataFrame:
    """``keep_reason`` of every trace in ``rows``, and ``due``, when its time of observation ends.

    Rows without an arrival time share their trace's fate but don't influence it.
    """

    def earliest(condition) -> F.Column:
        return F.min(F.when(condition, F.col("ingested_at")))

    traces = rows.groupBy("landscape_token", "trace_id").agg(
        F.timestamp_add("SECOND", F.lit(rules.watch_seconds), F.min("ingested_at")).alias("due"),
        earliest(F.col("status_code") == FAILED).alias("failed"),
        earliest(F.col("duration_ns") >= rules.slow_ns).alias("slow"),
    )
    reason = (
        F.when(F.col("failed") < F.col("due"), "error")
        .when(F.col("slow") < F.col("due"), "slow")
        .when(F.col("trace_id") < rules.share_below, "share")
        .otherwise(DROPPED)
    )
    return traces.select("landscape_token", "trace_id", "due", reason.alias("keep_reason"))


def _with_verdict(rows: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``rows`` with their trace's ``keep_reason``, null where there is none."""
    known = verdicts.select(F.col("landscape_token").alias("_tenant"), F.col("trace_id").alias("_trace"), "keep_reason")
    same = rows.landscape_token.eqNullSafe(known["_tenant"]) & rows.trace_id.eqNullSafe(known["_trace"])
    return rows.join(known, same, "left").drop("_tenant", "_trace")


def run_tail_sampling(stream: DataFrame, out: str, checkpoint: str, rules: SamplingRules = SamplingRules()) -> DataFrame:
    """Sample the raw spans in ``stream``, which come in order of arrival, into the folder ``out``.

    Runs until the stream is drained and returns ``sampled_spans``. Starting again with the
    same folders resumes where the last run stopped. Verdicts are kept for good,
    since late rows share the fate of their trace.
    """
    scratch_root(stream.sparkSession)
    columns = stream.columns

    def sample(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        judged, waiting = spark.createDataFrame([], _VERDICTS), batch.limit(0)
        if batch_id:
            judged = read_attempts(spark, f"{out}/verdicts", _VERDICTS).where(F.col("micro_batch") < batch_id)
            waiting = read_attempts(spark, f"{out}/waiting", stream.schema).where(F.col("micro_batch") == batch_id - 1).select(columns)
        arrived = _with_verdict(batch, judged).checkpoint()
        undecided = arrived.where("keep_reason is null").select(columns).unionByName(waiting)
        now = F.lit(arrived.agg(F.max("ingested_at")).first()[0])
        # A failure decides at once; everything else may still be outdone by one.
        over = F.col("due").isNull() | (F.col("due") <= now) | (F.col("keep_reason") == "error")
        verdicts = judge_traces(undecided, rules).where(over).select(_VERDICTS.fieldNames()).checkpoint()
        decided = _with_verdict(undecided, verdicts).checkpoint()
        kept = arrived.where("keep_reason is not null").unionByName(decided.where("keep_reason is not null"))
        write_attempt(kept.where(F.col("keep_reason") != DROPPED), f"{out}/kept", batch_id)
        write_attempt(verdicts, f"{out}/verdicts", batch_id)
        write_attempt(decided.where("keep_reason is null").select(columns), f"{out}/waiting", batch_id)

    run_until_drained(stream.writeStream.foreachBatch(sample).option("checkpointLocation", checkpoint))
    return sampled_spans(stream.sparkSession, out, stream.schema, rules)


def sampled_spans(spark: SparkSession, out: str, schema: StructType, rules: SamplingRules = SamplingRules()) -> DataFrame:
    """All rows kept so far with their ``keep_reason``; traces still observed are judged by what has arrived."""
    # Waiting rows are written last, so a micro-batch counts once they are there.
    last = spark.read.parquet(f"{out}/waiting{COMPLETED}").agg(F.max("micro_batch")).first()[0]
    columns = [*schema.fieldNames(), "keep_reason"]
    kept = read_attempts(spark, f"{out}/kept", StructType([*schema.fields, StructField("keep_reason", StringType())]))
    waiting = read_attempts(spark, f"{out}/waiting", schema).where(F.col("micro_batch") == last).drop("micro_batch")
    open_rows = _with_verdict(waiting, judge_traces(waiting, rules)).where(F.col("keep_reason") != DROPPED)
    return kept.where(F.col("micro_batch") <= last).select(columns).unionByName(open_rows.select(columns))
