"""Approximate jobs stay within their stated error bounds of the exact answers."""

import math
import os

import pytest

from spanscope import jobs
from spanscope.operators.calls import span_calls
from spanscope.operators.edges import directed_edges
from spanscope.sources.spans import normalize_spans, read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_edge_percentiles_rank_error(spark, base):
    spans = normalize_spans(read_table(spark, base, "trace_spans"), with_attributes=False)
    durations = {}
    for r in span_calls(spans).select("landscape", "commit_hash", "source_id", "target_id", "duration_ns").collect():
        durations.setdefault(tuple(r[:4]), []).append(r[4])
    approx = jobs.approx_edge_latency_percentiles(spark, base).collect()
    assert len(approx) == len(durations)
    for r in approx:
        vals = sorted(durations[tuple(r[:4])])
        n = len(vals)
        assert r.call_count == n
        for q, got in ((0.5, r.p50_ns), (0.9, r.p90_ns), (0.99, r.p99_ns)):
            k = max(1, math.ceil(round(q * n, 9)))
            ranks = [j + 1 for j, v in enumerate(vals) if v == got]
            assert ranks, "estimate must be an observed duration"
            assert min(abs(j - k) for j in ranks) <= 0.01 * n + 1


def test_distinct_functions_error(spark, base):
    exact = {tuple(r[:4]): r for r in jobs.communication_graph_all(spark, base).collect()}
    approx = jobs.approx_distinct_functions(spark, base).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[tuple(r[:4])]
        assert tuple(r[:10]) == tuple(e[:10]) and r.request_count == e.request_count
        assert r.execution_time == e.execution_time
        assert abs(r.function_count - e.function_count) <= max(1, 0.05 * e.function_count)


def test_trace_timeline_error(spark, base):
    from spanscope.plans.reference_sql import reference_sql
    from tests.oracle import duck, rows_of_sql

    exact = {(r[0], r[1]): r for r in rows_of_sql(duck(base), reference_sql("trace_timeline_exact"))}
    approx = jobs.approx_trace_timeline(spark, base).collect()
    assert len(approx) == len(exact)
    for r in approx:
        e = exact[(r.landscape, r.epoch_ns)]
        assert r.span_count == e[2]
        assert abs(r.trace_estimate - e[3]) <= max(1, 0.05 * e[3])


def test_heavy_hitters_bounds(spark, base):
    spans = normalize_spans(read_table(spark, base, "trace_spans"), with_attributes=False)
    counts, totals = {}, {}
    for r in spans.select("landscape", "entity_id").collect():
        totals[r[0]] = totals.get(r[0], 0) + 1
        counts[(r[0], r[1])] = counts.get((r[0], r[1]), 0) + 1
    got = {(r.landscape, r.entity_id): r.approx_count for r in jobs.heavy_hitter_functions(spark, base).collect()}
    for (land, ent), c in counts.items():
        n = totals[land]
        if ent != "" and c >= 0.01 * n:
            assert (land, ent) in got
        if c < 0.009 * n:
            assert (land, ent) not in got
    for (land, ent), c in got.items():
        assert ent != "" and abs(c - counts[(land, ent)]) <= 0.001 * totals[land]


def test_edges_with_few_functions_have_small_sketches(spark, base):
    spans = normalize_spans(read_table(spark, base, "trace_spans"), with_attributes=False)
    edges = directed_edges(span_calls(spans), approx_functions=0.01)
    plan = edges._jdf.queryExecution().toString()
    assert "hll_sketch_agg" in plan and "approx_count_distinct" not in plan
