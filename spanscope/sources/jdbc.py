"""Read spans from a relational database over JDBC.

The database table holds the raw span columns, with the attribute map stored
as JSON text (``{"key": "value", ...}``), since plain SQL tables have no map
type. Reads are split into parallel range scans over a numeric column
(``start_ns`` by default), so no single connection streams the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType

from spanscope.schema import RAW_SPAN_SCHEMA
from spanscope.sources.spans import normalize_spans


def read_raw_spans_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    user: str,
    password: str,
    partition_column: str = "start_ns",
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 16,
    driver: str | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Raw span rows from ``table`` at ``url``; attributes parsed from JSON text.

    Spark issues ``num_partitions`` range queries on ``partition_column`` in
    parallel. The bounds only shape the ranges; no row is filtered out. Without
    them the column's smallest and largest values are asked for first.
    """
    connection = {"url": url, "user": user, "password": password, "fetchsize": fetch_size} | ({"driver": driver} if driver else {})

    def reader():
        return spark.read.format("jdbc").options(**connection)

    if lower_bound is None or upper_bound is None:
        ends = f"SELECT MIN({partition_column}), MAX({partition_column}) FROM {table}"
        least, most = reader().option("query", ends).load().first()
        lower_bound = least if lower_bound is None else lower_bound
        upper_bound = most if upper_bound is None else upper_bound
    rows = reader().option("dbtable", table)
    if lower_bound is not None and upper_bound is not None:
        rows = rows.options(partitionColumn=partition_column, lowerBound=lower_bound, upperBound=upper_bound, numPartitions=num_partitions)
    return from_jdbc_rows(rows.load())


def from_jdbc_rows(rows: DataFrame) -> DataFrame:
    """Raw span layout from database rows: declared types, attribute JSON parsed to a map.

    Column names match whatever their case, as databases differ in it. Spans
    can't be told apart without tenant and span id, so those must be there.
    """
    rows = rows.toDF(*[c.lower() for c in rows.columns])
    if missing := {"landscape_token", "span_id"} - set(rows.columns):
        raise ValueError(f"the database table lacks {', '.join(sorted(missing))}")
    cols = []
    for field in RAW_SPAN_SCHEMA.fields:
        if field.name == "attributes" and "attributes" in rows.columns:
            parsed = F.from_json(F.col("attributes"), MapType(StringType(), StringType()))
            cols.append(F.coalesce(parsed, F.create_map().cast("map<string,string>")).alias("attributes"))
        elif field.name in rows.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return rows.select(*cols)


def read_spans_jdbc(spark: SparkSession, url: str, table: str, user: str, password: str, **options) -> DataFrame:
    """Canonical spans read from a database (see :func:`read_raw_spans_jdbc` for options)."""
    return normalize_spans(read_raw_spans_jdbc(spark, url, table, user, password, **options))
