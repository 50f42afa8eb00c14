"""Where failures begin and how far they spread up the call chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscope.operators.chains import resolve_chains
from spanscope.operators.cycles import find_cycles
from spanscope.plans.trees import first_copies
from spanscope.session import scratch_root

FAILED = "STATUS_CODE_ERROR"
_ORDER = ["ingested_at", "start_ns", "duration_ns", "parent_span_id", "object_id", "entity_id", "func_name", "status_code"]
_FUNCTION = ["landscape", "object_id", "entity_id", "func_name"]


def failure_chains(spans: DataFrame) -> DataFrame:
    """Every failed span with the chain of failed spans above it.

    ``spans`` is canonical plus ``ingested_at`` and ``status_code``. Columns beside the
    function's: ``origin`` (no direct child failed), ``spread`` (failed ancestors up
    to the first one that is missing or has not failed; each span of a cycle
    counts once) and ``surfaced`` (the chain ends where no parent is stored).
    """
    scratch_root(spans.sparkSession)
    scope = ["landscape"]
    nodes = first_copies(spans, _ORDER).withColumn("failed", F.col("status_code") == FAILED)
    parents = nodes.select("landscape", F.col("span_id").alias("parent_span_id"), F.col("failed").alias("parent_failed"))
    # Roots have no parent to look for; in the join they would all share one key.
    failed, columns = nodes.where("failed"), [*_FUNCTION, "span_id", "parent_span_id", "parent_failed"]
    children = failed.where("parent_span_id <> ''").join(parents, [*scope, "parent_span_id"], "left").select(*columns)
    roots = failed.where("parent_span_id = ''").withColumn("parent_failed", F.lit(None).cast("boolean")).select(*columns)
    found = children.unionByName(roots).checkpoint()
    blamed = found.where("parent_failed").select("landscape", F.col("parent_span_id").alias("span_id")).distinct()
    link = F.when(F.col("parent_failed"), F.col("parent_span_id")).alias("link")
    chains = resolve_chains(found.select("landscape", "span_id", link), scope, "span_id", "link")
    circular = chains.where("top is null").join(found.select("landscape", "span_id", link), [*scope, "span_id"]).select("landscape", "span_id", "link").checkpoint()
    chains = chains.where("top is not null")
    if not circular.isEmpty():
        # Chains that run into a cycle end before it and then count its spans once.
        rings = find_cycles(circular, scope, "span_id", "link").checkpoint()
        entries = rings.select("landscape", F.col("span_id").alias("link"), "size")
        tails = circular.join(rings, [*scope, "span_id"], "left_anti").join(entries, [*scope, "link"], "left")
        cut = tails.select("landscape", "span_id", F.when(F.col("size").isNull(), F.col("link")).alias("link"))
        ahead = tails.where("size is not null").select("landscape", F.col("span_id").alias("top"), "size")
        ends = resolve_chains(cut, scope, "span_id", "link").join(ahead, [*scope, "top"])
        chains = chains.unionByName(ends.select("landscape", "span_id", F.lit(None).cast("string").alias("top"), (F.col("hops") + F.col("size")).alias("hops")))
        chains = chains.unionByName(rings.select("landscape", "span_id", F.lit(None).cast("string").alias("top"), (F.col("size") - 1).alias("hops")))
    tops = found.select("landscape", F.col("span_id").alias("top"), F.col("parent_failed").isNull().alias("surfaced"))
    chains = chains.join(tops, [*scope, "top"], "left").select("landscape", "span_id", F.col("hops").alias("spread"), F.coalesce("surfaced", F.lit(False)).alias("surfaced"))
    origins = found.join(blamed.withColumn("blamed", F.lit(True)), [*scope, "span_id"], "left")
    return origins.join(chains, [*scope, "span_id"]).select(*_FUNCTION, "span_id", F.col("blamed").isNull().alias("origin"), "spread", "surfaced")


def error_origins(spans: DataFrame) -> DataFrame:
    """Per function: its failed spans, how many failures began there, how many reached the top, and the widest spread."""
    began = F.col("origin")
    return failure_chains(spans).groupBy(*_FUNCTION).agg(
        F.count("*").alias("failed_count"),
        F.count_if(began).alias("origin_count"),
        F.count_if(began & F.col("surfaced")).alias("surfaced_count"),
        F.max(F.when(began, F.col("spread"))).alias("max_spread"),
    )
