"""Which functions serve which HTTP route."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscope.operators.chains import resolve_chains
from spanscope.plans.trees import numbered_nodes
from spanscope.session import scratch_root

ROUTE_ATTRIBUTE = "http.route"
_FUNCTION = ["object_id", "entity_id", "func_name"]


def route_footprint(spans: DataFrame) -> DataFrame:
    """Per tenant, route and function: spans, requests that reach it, their share, and its own time.

    ``spans`` is canonical with attributes, plus ``ingested_at``. A span with a route is a
    request; every span belongs to the first request on its way up the call
    chain, itself included. Spans outside of any request are left out. Own time
    is a span's duration without that of its direct children; children that run
    side by side can make it negative.
    """
    scratch_root(spans.sparkSession)
    route = F.coalesce(F.try_element_at("attributes", F.lit(ROUTE_ATTRIBUTE)), F.lit(""))
    nodes = numbered_nodes(spans.withColumn("route", route), ("entity_id", "func_name", "route"))
    link = F.when(F.col("route") == "", F.col("parent")).alias("link")
    chains = resolve_chains(nodes.select("number", link), [], "number", "link").select("number", "top")
    requests = nodes.where("route <> ''").select(F.col("number").alias("top"), "landscape", "route")
    served = chains.join(requests.drop("landscape"), "top")

    own = nodes.select("number", "landscape", *_FUNCTION, (F.col("duration_ns") - F.coalesce("inner_ns", F.lit(0))).alias("self_ns"))
    keys = ["landscape", "route", *_FUNCTION]
    # Spans are added up per request first, so that a route with many requests isn't counted in one task.
    per_request = own.join(served, "number").groupBy(*keys, "top").agg(F.count("*").alias("spans"), F.sum("self_ns").alias("self_ns"))
    functions = per_request.groupBy(*keys).agg(F.sum("spans").alias("span_count"), F.count("*").alias("request_count"), F.sum("self_ns").alias("self_ns"))
    totals = requests.groupBy("landscape", "route").agg(F.count("*").alias("requests"))
    share = (F.col("request_count") / F.col("requests")).alias("request_share")
    return functions.join(totals, ["landscape", "route"]).select(*keys, "span_count", "request_count", share, "self_ns")
