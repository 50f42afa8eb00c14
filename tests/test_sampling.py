"""Trace sampling in many micro-batches with a restart, against a plain pass over the rows."""

import os
import tempfile
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from spanscope import jobs
from spanscope.schema import RAW_SPAN_SCHEMA
from spanscope.streaming.common import file_stream
from spanscope.streaming.sampling import run_tail_sampling

COLUMNS = ["landscape_token", "trace_id", "span_id", "parent_span_id", "start_ns", "duration_ns", "status_code", "ingested_at"]


def plain_sample(rows):
    traces = defaultdict(list)
    for row in rows:
        traces[row[:2]].append(row)
    kept = Counter()
    for (_, trace), members in traces.items():
        due = min(r[7] for r in members) + timedelta(seconds=600)
        watched = [r for r in members if r[7] < due]
        failed, slow = any(r[6] == "STATUS_CODE_ERROR" for r in watched), any(r[5] >= 10**9 for r in watched)
        reason = "error" if failed else "slow" if slow else "share" if trace < "1a" else None
        if reason:
            kept.update((*r, reason) for r in members)
    return kept


def sampled(df):
    return Counter(tuple(r) for r in df.select(*COLUMNS, "keep_reason").collect())


def test_stored_spans_in_batches_and_after_a_restart(spark, data_dir):
    table = pq.read_table(os.path.join(data_dir, "sf0.001", "trace_spans.parquet")).sort_by("ingested_at")
    work = tempfile.mkdtemp(prefix="spanscope-sampling-")
    os.mkdir(f"{work}/in")
    step = -(-table.num_rows // 5)

    def run(files):
        for k in files:
            pq.write_table(table.slice(k * step, step), f"{work}/in/{k}.parquet")
            os.utime(f"{work}/in/{k}.parquet", (1000 + k, 1000 + k))
        return sampled(run_tail_sampling(file_stream(spark, f"{work}/in", max_files=1).select(COLUMNS), f"{work}/out", f"{work}/checkpoint"))

    rows = spark.read.schema(RAW_SPAN_SCHEMA).parquet(os.path.join(data_dir, "sf0.001", "trace_spans.parquet")).select(COLUMNS).collect()
    expected = plain_sample([tuple(r) for r in rows])
    run(range(3))
    assert run(range(3, 5)) == expected and {r[-1] for r in expected} == {"error", "slow", "share"}
    assert sampled(jobs.stream_tail_sampling(spark, os.path.join(data_dir, "sf0.001"))) == expected


def test_late_rows_share_their_traces_fate(spark):
    start = datetime(2026, 10, 1)
    rows = [
        ("L", "f1", "late failure", 0, "OK"), ("L", "f2", "failure in time", 0, "OK"), ("L", "0a", "share", 0, "OK"), ("l", "f2", "other tenant", 0, "OK"),
        ("L", "f2", "failure", 599, "STATUS_CODE_ERROR"), ("L", "f1", "failure", 600, "STATUS_CODE_ERROR"), ("L", "0a", "failure", 900, "STATUS_CODE_ERROR"),
        (None, None, "no trace", 900, "STATUS_CODE_ERROR"), ("L", "f2", "late", 90_000, "OK"), (None, None, "no trace", 90_000, "OK"),
    ]
    work = tempfile.mkdtemp(prefix="spanscope-late-")
    for k, (tenant, trace, span, at, status) in enumerate(rows):
        row = (tenant, trace, span, "", 0, 1, status, start + timedelta(seconds=at))
        schema = "landscape_token string, trace_id string, span_id string, parent_span_id string, start_ns long, duration_ns long, status_code string, ingested_at timestamp"
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{work}/in")
    for batches in (1, 100):
        stream = file_stream(spark, f"{work}/in", max_files=batches).select(COLUMNS)
        found = sampled(run_tail_sampling(stream, f"{work}/out{batches}", f"{work}/checkpoint{batches}"))
        kept = Counter((r[0], r[1], r[2], r[-1]) for r in found.elements())
        assert kept == {
            ("L", "f2", "failure in time", "error"): 1, ("L", "f2", "failure", "error"): 1, ("L", "f2", "late", "error"): 1,
            ("L", "0a", "share", "share"): 1, ("L", "0a", "failure", "share"): 1, (None, None, "no trace", "error"): 2,
        }
