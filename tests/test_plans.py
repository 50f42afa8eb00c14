"""Physical plans: pruning, pushdown and no Python evaluation."""

import os

import pytest

from spanscope import jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df):
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def scan_sections(df):
    text = formatted(df)
    parts = [p.strip() for p in text.split("\n\n")]
    return [p for p in parts if "Scan parquet" in p.split("\n")[0] and "ReadSchema" in p]


@pytest.mark.parametrize(
    "job",
    ["communication_graph_all", "function_calls_all", "span_timeline_all", "edge_latency_percentiles",
     "answer_communication_requests", "parse_requests", "ingest_export_batches", "span_depth"],
)
def test_no_python_evaluation(spark, data_dir, job):
    df = getattr(jobs, job)(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_text(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in plan


def test_raw_scan_prunes_columns(spark, data_dir):
    df = jobs.function_hotspots(spark, os.path.join(data_dir, "sf0.001"))
    plan = plan_text(df)
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "attributes" not in schema and "status_message" not in schema
