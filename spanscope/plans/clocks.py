"""Clock differences between hosts, estimated from the calls between them.

A called span lies within its caller's waiting time, so the middles of the two
are close together on true clocks. The median difference of all calls between
two hosts therefore tells how far their clocks are apart. Each tenant's hosts are
connected through the pairs with the most calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscope.functions import floor_div
from spanscope.operators.percentiles import exact_percentiles
from spanscope.session import scratch_root

HOST_KEY = "host.name"


def with_host(spans: DataFrame) -> DataFrame:
    """Canonical spans with ``attributes`` given a column ``host_name``, ``''`` where it is unknown."""
    return spans.withColumn("host_name", F.coalesce(F.try_element_at("attributes", F.lit(HOST_KEY)), F.lit(""))).drop("attributes")


def host_gaps(spans: DataFrame) -> DataFrame:
    """Per tenant and two hosts ``a`` < ``b``: the calls ``n`` between them and how far clock ``b`` is ahead (``gap``)."""
    named = spans.where("host_name <> ''").withColumn("middle", F.col("start_ns") + floor_div("duration_ns", 2))
    kids = named.where("parent_span_id <> ''").select("landscape", "parent_span_id", "host_name", "middle")
    parents = named.select("landscape", F.col("span_id").alias("parent_span_id"), F.col("host_name").alias("other"), F.col("middle").alias("other_middle"))
    ahead = F.col("middle") - F.col("other_middle")
    calls = kids.join(parents, ["landscape", "parent_span_id"]).where("host_name <> other").select(
        "landscape", F.least("host_name", "other").alias("a"), F.greatest("host_name", "other").alias("b"),
        F.when(F.col("host_name") > F.col("other"), ahead).otherwise(-ahead).alias("value"),
    )
    return exact_percentiles(calls, ["landscape", "a", "b"], "value", {"gap": 0.5})


def _hooked(links: DataFrame) -> DataFrame:
    """Follow links from group to group (``root``, ``top``, ``shift``) to their ends, adding up the shifts."""
    moved = True
    while moved:
        further = links.select("landscape", F.col("root").alias("top"), F.col("top").alias("next"), F.col("shift").alias("more"))
        links = links.join(further, ["landscape", "top"], "left").select(
            "landscape", "root", F.coalesce("next", "top").alias("top"), (F.col("shift") + F.coalesce("more", F.lit(0))).alias("shift"), F.col("next").isNotNull().alias("moved")
        ).checkpoint()
        moved = not links.where("moved").isEmpty()
        links = links.drop("moved")
    return links


def clock_offsets(gaps: DataFrame) -> DataFrame:
    """Offset of each host's clock (``landscape``, ``host_name``, ``clock_offset_ns``) from the smallest connected host's.

    Connects hosts through the pairs with the most calls, ties to the smaller
    names. In each round every group of connected hosts takes its
    best pair to another group. As no two pairs are equally good, this gives the
    same connections as going through all pairs in order, in few rounds.
    """
    scratch_root(gaps.sparkSession)
    gaps = gaps.select("landscape", "a", "b", "n", "gap").checkpoint()
    hosts = gaps.select("landscape", F.explode(F.array("a", "b")).alias("host_name")).distinct()
    hosts = hosts.select("landscape", "host_name", F.col("host_name").alias("root"), F.lit(0).cast("long").alias("place")).checkpoint()
    while True:
        sides = gaps
        for end in ("a", "b"):
            sides = sides.join(hosts.select("landscape", F.col("host_name").alias(end), F.col("root").alias(f"root_{end}"), F.col("place").alias(f"place_{end}")), ["landscape", end])
        # How far the root of b is ahead of the root of a.
        apart = (F.col("place_a") + F.col("gap") - F.col("place_b")).alias("shift")
        between = sides.where("root_a <> root_b").select("landscape", "a", "b", "n", "root_a", "root_b", apart).checkpoint()
        if between.isEmpty():
            break
        order = [(-F.col("n")).alias("fewer"), "a", "b"]
        choices = between.select("landscape", F.col("root_a").alias("root"), F.struct(*order, F.col("root_b").alias("top"), (-F.col("shift")).alias("shift")).alias("best"))
        choices = choices.unionByName(between.select("landscape", F.col("root_b").alias("root"), F.struct(*order, F.col("root_a").alias("top"), "shift").alias("best")))
        links = choices.groupBy("landscape", "root").agg(F.min("best").alias("best")).select("landscape", "root", "best.top", "best.shift").checkpoint()
        # Two groups that choose each other would link in a circle; the smaller one stays.
        back = links.select("landscape", F.col("top").alias("root"), F.col("root").alias("top"), F.lit(True).alias("mutual"))
        links = links.join(back, ["landscape", "root", "top"], "left").where("mutual is null or root > top").drop("mutual")
        ends = _hooked(links.checkpoint())
        hosts = hosts.join(ends, ["landscape", "root"], "left").select(
            "landscape", "host_name", F.coalesce("top", "root").alias("root"), (F.col("place") + F.coalesce("shift", F.lit(0))).alias("place")
        ).checkpoint()
    zero = hosts.groupBy("landscape", "root").agg(F.min_by("place", "host_name").alias("zero"))
    return hosts.join(zero, ["landscape", "root"]).select("landscape", "host_name", (F.col("place") - F.col("zero")).alias("clock_offset_ns"))


def align_spans(spans: DataFrame, offsets: DataFrame) -> DataFrame:
    """Start times of all spans (with ``host_name``) as the clock of their group's smallest host would have told them."""
    offset = F.coalesce("clock_offset_ns", F.lit(0).cast("long"))
    return spans.join(offsets, ["landscape", "host_name"], "left").select(
        "landscape", "span_id", "host_name", "start_ns", offset.alias("clock_offset_ns"), (F.col("start_ns") - offset).alias("aligned_start_ns")
    )
