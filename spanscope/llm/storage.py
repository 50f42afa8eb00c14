"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from spanscope.session import fresh_path

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _drop_shuffles_when_done(spark: SparkSession):
    """Let Spark remove a write's shuffle files as soon as the write has ended."""
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and return it as read from there.

    This cuts the lineage: whatever reads the result later survives the loss
    of any executor without repeating the work behind it.
    """
    spark = df.sparkSession
    path = fresh_path(spark, purpose)
    with _drop_shuffles_when_done(spark):
        df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
