"""Run one packaged job and write its result.

    python -m spanscope JOB INPUT_FOLDER OUTPUT_PATH [--format parquet]
    python -m spanscope communication_graph_all /data/tables /out/graph

The session takes its master and settings from the environment, as with any
PySpark program (``PYSPARK_SUBMIT_ARGS``, ``spark-defaults.conf``).

``INPUT_FOLDER`` holds the input tables as Parquet (``trace_spans``,
``export_batches``, ``api_requests``, ``landscapes``); the result is written
to ``OUTPUT_PATH`` in the given format; the path must not exist yet.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from spanscope import jobs


def available_jobs() -> dict:
    """Public job functions of :mod:`spanscope.jobs` taking ``(spark, base)``."""
    out = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "base"]:
            out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    known = available_jobs()
    parser = argparse.ArgumentParser(prog="spanscope", description="Run a spanscope job.")
    parser.add_argument("job", choices=sorted(known))
    parser.add_argument("input_folder")
    parser.add_argument("output_path")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "orc", "csv"])
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"spanscope-{args.job}").getOrCreate()
    result = known[args.job](spark, args.input_folder)
    result.write.mode("errorifexists").format(args.format).save(args.output_path)
    return 0


if __name__ == "__main__":
    sys.exit(main())
