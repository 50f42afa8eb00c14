"""Connected components of large sparse graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscope.llm.storage import stored


def _stars(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Hang the neighbours of every node on the smallest node among them and itself."""
    seen = edges
    if both_ways:
        seen = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = seen.groupBy(F.col("high").alias("node")).agg(F.least(F.min("low"), F.col("node")).alias("least"))
    joined = seen.join(least, seen.high == least.node)
    if both_ways:
        moved = joined.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    else:
        moved = joined.select(F.col("low").alias("high"), F.col("least").alias("low")).unionByName(
            least.select(F.col("node").alias("high"), F.col("least").alias("low"))
        )
    return moved.where("high <> low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge.

    ``edges`` has the long columns ``high`` and ``low``; direction and repeats
    don't matter. Returns ``node`` and ``component``. Alternates large-star and
    small-star steps until each component is a star around its smallest node;
    the number of steps grows with the logarithm of the graph, and no step
    gathers a node's neighbours in one place.
    """
    edges = stored(
        edges.where("high <> low").select(F.greatest("high", "low").alias("high"), F.least("high", "low").alias("low")).distinct(),
        "edges",
    )
    while True:
        moved = stored(_stars(_stars(edges, True), False), "stars")
        settled = moved.count() == edges.count() and not moved.exceptAll(edges).take(1)
        edges = moved
        if settled:
            break
    leaves = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return leaves.unionByName(edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())
