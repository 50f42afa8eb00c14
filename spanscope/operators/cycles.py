"""Cycles among nodes that each have one link, such as spans that are each other's parents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscope.session import scratch_root


def find_cycles(links: DataFrame, scope: Sequence[str], node: str, link: str) -> DataFrame:
    """The nodes on cycles: scope, node, ``cycle`` (its smallest node) and ``size``.

    ``links`` has one row per (scope, node), every ``link`` names a node of the same
    scope, and so every chain of links ends up in a cycle. Links are followed
    1, 2, 4, ... steps at a time. Once as many nodes are reached as half the
    steps reached, all of these lie on cycles, so the number of joins grows with
    the logarithm of the longest chain. Nothing is grouped by cycle before it
    is counted.
    """
    scope = list(scope)
    scratch_root(links.sparkSession)
    keys = [*scope, "node"]
    one = links.select(*scope, F.col(node).alias("node"), F.col(link).alias("to")).checkpoint()

    def twice(steps: DataFrame, *values: F.Column) -> DataFrame:
        further = steps.select(*scope, F.col("node").alias("to"), F.col("to").alias("next"), *[F.col(c).alias(f"next_{c}") for c in steps.columns if c == "cycle"])
        return steps.join(further, [*scope, "to"]).select(*keys, F.col("next").alias("to"), *values).checkpoint()

    steps, reached = one, None
    while True:
        found = steps.select(*scope, F.col("to").alias("node")).distinct().checkpoint()
        count = found.count()
        if count == reached:
            break
        reached, steps = count, twice(steps)
    ring = one.join(found, keys, "left_semi").withColumn("cycle", F.col("node"))
    changed = True
    while changed:
        further = twice(ring, F.least("cycle", "next_cycle").alias("cycle"), (F.col("next_cycle") < F.col("cycle")).alias("changed"))
        changed = not further.where("changed").isEmpty()
        ring = further.drop("changed")
    sizes = ring.groupBy(*scope, "cycle").agg(F.count("*").alias("size"))
    return ring.join(sizes, [*scope, "cycle"]).select(*scope, F.col("node").alias(node), "cycle", "size")
