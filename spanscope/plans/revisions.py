"""The code revision that spans without one most likely ran on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spanscope.operators.carry import carry_forward
from spanscope.operators.chains import resolve_chains
from spanscope.plans.trees import first_copies
from spanscope.session import scratch_root

_ORDER = ["ingested_at", "start_ns", "parent_span_id", "service_name", "commit_hash"]


def _callers_commit(nodes: DataFrame, bare: DataFrame) -> DataFrame:
    """``bare`` spans with ``caller``, the commit of the nearest ancestor that has one."""
    parents = nodes.select("landscape", F.col("span_id").alias("parent_span_id"), F.col("commit_hash").alias("parent_commit"))
    # Roots have no parent to look for; in the join they would all share one key.
    children = bare.where("parent_span_id <> ''").join(parents, ["landscape", "parent_span_id"])
    found = children.select("landscape", "span_id", "parent_span_id", "parent_commit").checkpoint()
    link = F.when(F.col("parent_commit") == "", F.col("parent_span_id")).alias("link")
    # A chain may end in a span without a stored parent, which isn't in ``found``.
    ends = bare.join(found, ["landscape", "span_id"], "left_anti").select("landscape", "span_id", F.lit(None).cast("string").alias("link"))
    chains = resolve_chains(found.select("landscape", "span_id", link).unionByName(ends), ["landscape"], "span_id", "link")
    tops = found.where("parent_commit <> ''").select("landscape", F.col("span_id").alias("top"), F.col("parent_commit").alias("caller"))
    callers = chains.join(tops, ["landscape", "top"]).select("landscape", "span_id", "caller")
    return bare.join(callers, ["landscape", "span_id"], "left")


def fill_missing_commits(spans: DataFrame) -> DataFrame:
    """One row per span with ``commit_hash`` and ``commit_source``, the rule that gave it.

    ``spans`` is canonical plus ``ingested_at`` and ``service_name``. A span keeps its ``own``
    commit. Without one it takes that of its nearest ``caller`` that has one, or else
    the latest that its ``service`` ran on when the span started (of several at
    the same time the smallest). If there is none either, the commit stays empty
    and the source is ``none``. Callers in a circle without a commit count as none.
    """
    scratch_root(spans.sparkSession)
    nodes = first_copies(spans, _ORDER).drop("copies", "ingested_at").checkpoint()
    own, bare = nodes.where("commit_hash <> ''"), nodes.where("commit_hash = ''")
    called = _callers_commit(nodes, bare).select("landscape", "span_id", "service_name", "start_ns", "caller").checkpoint()

    series = ["landscape", "service_name"]
    left = called.where("caller is null")
    known = own.select(*series, "start_ns", "commit_hash").unionByName(left.select(*series, "start_ns", F.lit(None).cast("string").alias("commit_hash")))
    moments = known.groupBy(*series, "start_ns").agg(F.min("commit_hash").alias("running"))
    served = left.join(carry_forward(moments, series, "start_ns", "running"), [*series, "start_ns"])

    source = F.when(F.col("running").isNotNull(), "service").otherwise("none")
    return (
        own.select("landscape", "span_id", "commit_hash", F.lit("own").alias("commit_source"))
        .unionByName(called.where("caller is not null").select("landscape", "span_id", F.col("caller").alias("commit_hash"), F.lit("caller").alias("commit_source")))
        .unionByName(served.select("landscape", "span_id", F.coalesce("running", F.lit("")).alias("commit_hash"), source.alias("commit_source")))
    )
