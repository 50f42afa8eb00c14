"""Stream sources, exactly-once changelog sinks and helpers shared by the streaming jobs.

Aggregating streams run in update mode: each micro-batch emits only the keys
whose value changed, with the value as held in checkpointed state. Sinks
write each attempt at a micro-batch to a new folder
``micro_batch=<id>/attempt=<unique>`` and never delete anything. Once all of
an attempt is written it is listed in a folder beside the data; readers take
the last listed attempt per micro-batch, so a half-written one is never read
and a replayed micro-batch is counted once. The current result of a changelog is the newest row per key.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from spanscope.schema import RAW_SPAN_SCHEMA


#: Appended to a sink's folder name: where its complete attempts are listed.
COMPLETED = "-completed"


def file_stream(
    spark: SparkSession, path: str, schema: StructType = RAW_SPAN_SCHEMA, max_files: int | None = None
) -> DataFrame:
    """Stream the Parquet files at ``path`` (a folder or glob), oldest first, with a declared schema."""
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def run_until_drained(writer: DataStreamWriter) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the source allows, then stop."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def write_attempt(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one attempt at micro-batch ``batch_id`` into a new folder under ``path``, then list it as complete."""
    attempt = f"a{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(f"{path}/micro_batch={batch_id}/attempt={attempt}")
    done = df.sparkSession.range(1).select(
        F.lit(batch_id).cast("long").alias("micro_batch"), F.lit(attempt).alias("attempt"), F.lit(time.time_ns()).alias("finished_ns")
    )
    done.coalesce(1).write.mode("append").parquet(f"{path}{COMPLETED}")


def read_attempts(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Rows written by :func:`write_attempt`, the last complete attempt per micro-batch."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(_with_batch(schema))
    log = reader.parquet(path)
    completed = spark.read.schema("micro_batch long, attempt string, finished_ns long").parquet(f"{path}{COMPLETED}")
    chosen = completed.groupBy("micro_batch").agg(F.max_by("attempt", "finished_ns").alias("attempt"))
    return log.join(chosen, ["micro_batch", "attempt"], "left_semi").drop("attempt")


def count_batches(spark: SparkSession, path: str) -> int:
    """How many micro-batches :func:`write_attempt` has completed under ``path``."""
    return spark.read.schema("micro_batch long").parquet(f"{path}{COMPLETED}").distinct().count()


def changelog_sink(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function storing each micro-batch's rows with :func:`write_attempt`."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_attempt(batch, path, batch_id)

    return write


def latest_per_key(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str]) -> DataFrame:
    """Current rows of an update-mode changelog: per key, the row of the newest micro-batch.

    The newest row is found with a partial aggregate (``max_by``), so no key
    collects its history in one task.
    """
    keys = list(keys)
    log = read_attempts(spark, path, schema)
    values = [c for c in schema.fieldNames() if c not in keys]
    newest = F.max_by(F.struct(*values), F.col("micro_batch")).alias("row")
    return log.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"row.{c}").alias(c) for c in values])


def _with_batch(schema: StructType) -> StructType:
    return StructType(
        schema.fields + [StructField("micro_batch", LongType()), StructField("attempt", StringType())]
    )
