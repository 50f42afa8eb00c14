"""Call-tree jobs on small hand-made trees, including cycles and orphans."""

import datetime

import pytest
from spanscope.schema import RAW_SPAN_SCHEMA
from spanscope.sources.spans import normalize_spans

T0 = datetime.datetime(2026, 10, 1)


def spans(spark, rows):
    """Rows of (tenant, trace, span, parent, start, duration); arrival order is the list order."""
    raw = [
        (land, trace, sid, parent, "n", "SPAN_KIND_INTERNAL", "svc", f"obj-{sid}", "e", "f", start, dur,
         "STATUS_CODE_UNSET", None, {}, T0 + datetime.timedelta(seconds=i))
        for i, (land, trace, sid, parent, start, dur) in enumerate(rows)
    ]
    return normalize_spans(spark.createDataFrame(raw, RAW_SPAN_SCHEMA), keep=("trace_id", "ingested_at"))


ROWS = [
    ("T", "t1", "r", "", 0, 100),
    ("T", "t1", "a", "r", 10, 50),
    ("T", "t1", "b", "r", 20, 75),   # ends last among r's children
    ("T", "t1", "c", "b", 30, 60),   # only child of b
    ("T", "t1", "d", "c", 40, 5),
    ("T", "t2", "o", "missing", 5, 5),  # orphan
    ("T", "t2", "x", "y", 0, 1),     # x -> y -> x: a cycle
    ("T", "t2", "y", "x", 0, 1),
    ("T", "t2", "z", "x", 0, 1),     # hangs below the cycle
    ("U", "t1", "a", "r", 10, 50),   # same ids in another tenant: parent r is missing there
    ("T", "t1", "d", "c", 40, 5),    # a repeated copy, arriving later
]


def test_critical_path_contributions_add_up_for_every_trace(spark, data_dir):
    import os

    from spanscope import jobs

    base = os.path.join(data_dir, "sf0.01")
    path = jobs.critical_path(spark, base)
    totals = path.groupBy("landscape", "root_span_id").agg({"contribution_ns": "sum"})
    tops = path.where("position = 0").select("landscape", "root_span_id", "duration_ns")
    rows = totals.join(tops, ["landscape", "root_span_id"]).collect()
    assert rows and all(r["sum(contribution_ns)"] == r.duration_ns for r in rows)


def final_plan(job, spark):
    return job(spans(spark, ROWS))._jdf.queryExecution().executedPlan().toString()
