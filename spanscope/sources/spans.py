"""Read raw spans and turn them into the canonical span schema."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscope.schema import (
    CANONICAL_COLUMNS,
    COMMIT_ATTRIBUTE,
    KEY_TEXT_COLUMNS,
    LANDSCAPE_SCHEMA,
    RAW_SPAN_SCHEMA,
    API_REQUEST_SCHEMA,
    API_RESPONSE_SCHEMA,
    EXPORT_BATCH_SCHEMA,
)


def read_raw_spans(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Scan raw span Parquet files (a path or a list of paths) with the declared schema."""
    paths = [path] if isinstance(path, str) else list(path)
    return spark.read.schema(RAW_SPAN_SCHEMA).parquet(*paths)


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one of the known input tables under ``base`` with its schema."""
    schemas = {
        "trace_spans": RAW_SPAN_SCHEMA,
        "export_batches": EXPORT_BATCH_SCHEMA,
        "api_requests": API_REQUEST_SCHEMA,
        "api_responses": API_RESPONSE_SCHEMA,
        "landscapes": LANDSCAPE_SCHEMA,
    }
    return spark.read.schema(schemas[name]).parquet(f"{base.rstrip('/')}/{name}.parquet")


def commit_of(attributes="attributes") -> F.Column:
    """Commit of a span: the revision attribute, ``''`` when the key is absent."""
    attrs = F.col(attributes) if isinstance(attributes, str) else attributes
    return F.coalesce(F.try_element_at(attrs, F.lit(COMMIT_ATTRIBUTE)), F.lit(""))


def normalize_spans(
    raw: DataFrame,
    keep: Iterable[str] = (),
    with_attributes: bool = True,
    drop_empty_ids: bool = True,
) -> DataFrame:
    """Canonical spans from raw collector rows.

    ``landscape_token`` becomes ``landscape``; the key text columns turn null
    into ``''`` and are otherwise kept byte for byte; the commit is promoted
    from the attribute map. Rows whose span id is empty are dropped (an empty
    id would make such a span the parent of every root). Repeated rows are
    kept. ``keep`` names extra raw columns to carry along, such as
    ``trace_id`` or ``ingested_at``.
    """
    cols = [F.col("landscape_token").alias("landscape")]
    cols += [F.coalesce(F.col(c), F.lit("")).alias(c) for c in KEY_TEXT_COLUMNS]
    cols += [F.col("start_ns"), F.col("duration_ns"), commit_of().alias("commit_hash")]
    if with_attributes:
        cols.append(F.col("attributes"))
    cols += [F.col(c) for c in keep]
    out = raw.select(*cols)
    if drop_empty_ids:
        out = out.where(F.col("span_id") != "")
    return out


def spans_from_path(
    spark: SparkSession, path: str, keep: Iterable[str] = (), with_attributes: bool = False
) -> DataFrame:
    """Canonical spans of a raw span file or folder, attributes dropped by default."""
    return normalize_spans(read_raw_spans(spark, path), keep=keep, with_attributes=with_attributes)


def canonical(df: DataFrame) -> DataFrame:
    """Project a span frame to the nine canonical columns."""
    return df.select(*CANONICAL_COLUMNS)
