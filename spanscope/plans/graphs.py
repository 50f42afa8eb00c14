"""Graph questions over the directed call edges of each tenant and commit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spanscope.operators.calls import span_calls
from spanscope.session import scratch_root

SCOPE = ["landscape", "commit_hash"]


def _pairs(edges: DataFrame) -> DataFrame:
    return edges.select(*SCOPE, "source_id", "target_id").distinct()


def object_reachability(edges: DataFrame) -> DataFrame:
    """Every (source, target) joined by a chain of one or more calls, with the fewest hops.

    Breadth-first: each round extends the newest paths by one edge and keeps
    only pairs not reached before, so the first time a pair appears is its
    shortest distance. Rounds are equi-joins on (tenant, commit, object);
    the loop ends when a round finds nothing new, after at most the longest
    shortest path. Each round's new pairs are checkpointed, so the lineage of
    the growing result is a union of short, materialized pieces.
    """
    spark = edges.sparkSession
    scratch_root(spark)
    step = _pairs(edges).checkpoint()
    reached = step.withColumn("hops", F.lit(1)).checkpoint()
    frontier = reached
    hops = 1
    while True:
        hops += 1
        nxt = (
            frontier.select(*SCOPE, "source_id", F.col("target_id").alias("mid"))
            .join(step.select(*SCOPE, F.col("source_id").alias("mid"), "target_id"), [*SCOPE, "mid"])
            .select(*SCOPE, "source_id", "target_id")
            .distinct()
            .join(reached, [*SCOPE, "source_id", "target_id"], "left_anti")
            .withColumn("hops", F.lit(hops))
            .checkpoint()
        )
        if nxt.isEmpty():
            break
        reached = reached.unionByName(nxt)
        frontier = nxt
    return reached.select(*SCOPE, "source_id", "target_id", F.col("hops").cast("int").alias("hops"))


def object_components(edges: DataFrame) -> DataFrame:
    """Connected parts of each tenant's and commit's call graph, directions ignored.

    Every object starts labelled with itself and repeatedly takes the
    smallest label among itself and its neighbours; when no label changes,
    each object carries the bytewise smallest id of its component. Rounds
    are equi-joins and aggregations per object, checkpointed each time.
    """
    spark = edges.sparkSession
    scratch_root(spark)
    pairs = _pairs(edges)
    undirected = pairs.unionByName(
        pairs.select(*SCOPE, F.col("target_id").alias("source_id"), F.col("source_id").alias("target_id"))
    ).distinct().checkpoint()
    labels = (
        undirected.select(*SCOPE, F.col("source_id").alias("object_id"))
        .distinct()
        .withColumn("label", F.col("object_id"))
        .checkpoint()
    )
    while True:
        offers = undirected.join(
            labels.select(*SCOPE, F.col("object_id").alias("source_id"), "label"), [*SCOPE, "source_id"]
        ).select(*SCOPE, F.col("target_id").alias("object_id"), F.col("label").alias("offer"))
        best = offers.groupBy(*SCOPE, "object_id").agg(F.min("offer").alias("offer"))
        updated = labels.join(best, [*SCOPE, "object_id"], "left").select(
            *SCOPE, "object_id", F.least("label", "offer").alias("label"),
            (F.coalesce(F.col("offer") < F.col("label"), F.lit(False))).alias("changed"),
        ).checkpoint()
        labels = updated.select(*SCOPE, "object_id", "label")
        if updated.where("changed").isEmpty():
            break
    w = Window.partitionBy(*SCOPE, "label")
    return labels.select(
        *SCOPE, "object_id", F.col("label").alias("component_id"),
        F.count(F.lit(1)).over(w).alias("component_size"),
    )


def commit_pairs(spans: DataFrame) -> DataFrame:
    """Each non-empty commit of a tenant with the next one, ordered by earliest span start (ties by text)."""
    firsts = spans.where(F.col("commit_hash") != "").groupBy("landscape", "commit_hash").agg(
        F.min("start_ns").alias("first_ns")
    )
    w = Window.partitionBy("landscape").orderBy("first_ns", "commit_hash")
    return firsts.withColumn("to_commit", F.lead("commit_hash").over(w)).where(
        F.col("to_commit").isNotNull()
    ).select("landscape", F.col("commit_hash").alias("from_commit"), "to_commit")


def commit_graph_diff(spans: DataFrame) -> DataFrame:
    """Directed edges added or removed between each commit of a tenant and the next.

    Non-empty commits are ordered by their earliest span start (ties by
    commit text); an edge of a commit is a distinct (source, target) of
    calls whose child has that commit. Consecutive commits are paired, and a
    full outer join of their edge sets keeps the edges present on one side
    only.
    """
    pairs = commit_pairs(spans)
    edges = _pairs(span_calls(spans).where(F.col("commit_hash") != ""))
    old = pairs.join(
        edges.withColumnRenamed("commit_hash", "from_commit"), ["landscape", "from_commit"]
    ).withColumn("in_old", F.lit(True))
    new = pairs.join(
        edges.withColumnRenamed("commit_hash", "to_commit"), ["landscape", "to_commit"]
    ).withColumn("in_new", F.lit(True))
    keys = ["landscape", "from_commit", "to_commit", "source_id", "target_id"]
    both = old.join(new, keys, "full_outer")
    return both.where(F.col("in_old").isNull() | F.col("in_new").isNull()).select(
        *keys, F.when(F.col("in_new"), F.lit("added")).otherwise(F.lit("removed")).alias("change")
    )
