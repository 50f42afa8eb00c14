import os
import tempfile

from spanscope.__main__ import available_jobs, main


def test_lists_jobs():
    names = available_jobs()
    assert "communication_graph_all" in names and "span_timeline" in names
    assert not any(n.startswith("_") for n in names)


def test_runs_a_job(spark, data_dir):
    out = os.path.join(tempfile.mkdtemp(prefix="spanscope-cli-"), "graph")
    assert main(["communication_graph", os.path.join(data_dir, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0
