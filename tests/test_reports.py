"""Reports against plain Python over the same tables."""

import math
import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from spanscope import jobs
from tests import graph_model as model
from tests.oracle import rows_of_spark


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


def table(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def same(found, expected):
    assert rows_of_spark(found) == sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in expected), key=repr)


def test_service_levels(spark, base):
    responses = {r["request_id"]: r for r in table(base, "api_responses")}
    groups = defaultdict(list)
    for r in table(base, "api_requests"):
        groups[r["route"], r["landscape_token"]].append(responses.get(r["request_id"]))
    expected = []
    for key, found in groups.items():
        answered = [r for r in found if r and r["status"] is not None]
        times = sorted(r["duration_us"] for r in answered)
        errors = [sum(low <= r["status"] < low + 100 for r in answered) for low in (400, 500)]
        ranks = [times[math.ceil(q * len(times) / 100) - 1] if times else None for q in (50, 95, 99)]
        expected.append((*key, len(found), len(answered), *errors, errors[1] / len(answered) if answered else None, *ranks))
    same(jobs.request_service_levels(spark, base), expected)


def test_time_ranges(spark, base):
    totals = defaultdict(lambda: [0, 0, 0, 0])
    for land, _, source, target, entity, function, start, duration in model.calls(base):
        week = (start - jobs.INCIDENT_NS) // (7 * jobs.DAY_NS) + 1
        if week in (0, 1):
            total = totals[land, source, target, entity, function]
            total[week] += 1
            total[2 + week] += duration
    same(jobs.compare_time_ranges(spark, base), [(*key, *total) for key, total in totals.items()])


def test_packages(spark, base):
    def packages(name):
        separator = "/" if "/" in name else "."
        parts = name.split(separator)
        return {separator.join(parts[:k]) for k in range(1, len(parts))}

    objects, calls = defaultdict(set), defaultdict(Counter)
    for land, commit, source, target, *_ in model.calls(base):
        outer, inner = packages(source), packages(target)
        for name, own in ((source, outer), (target, inner)):
            for package in own:
                objects[land, commit, package].add(name)
        for package in outer | inner:
            calls[land, commit, package]["inner" if package in outer & inner else "out" if package in outer else "in"] += 1
    same(jobs.package_coupling(spark, base), [(*key, len(own), *(calls[key][k] for k in ("inner", "out", "in"))) for key, own in objects.items()])


def first_copies(base, *ties):
    copies = {}
    for r in table(base, "trace_spans"):
        if r["span_id"]:
            r = {k: v or "" if k.endswith("_id") or k == "func_name" else v for k, v in r.items()}
            r["commit"] = dict(r["attributes"]).get("vcs.ref.head.revision") or ""
            order = r["ingested_at"], r["start_ns"], r["duration_ns"], *(r[k].encode() for k in ("parent_span_id", "object_id", "func_name", *ties))
            key = r["landscape_token"], r["span_id"]
            if key not in copies or order < copies[key][0]:
                copies[key] = order, r
    return {key: r for key, (_, r) in copies.items()}


def test_call_paths(spark, base):
    spans = first_copies(base, "commit")
    inner = Counter()
    for (land, _), r in spans.items():
        inner[land, r["parent_span_id"]] += r["duration_ns"]
    totals = defaultdict(lambda: [0, 0, 0])
    for (land, span), r in spans.items():
        chain, above = [r], {span}
        while (parent := spans.get((land, chain[-1]["parent_span_id"]))) and parent["span_id"] not in above:
            chain.append(parent)
            above.add(parent["span_id"])
        if not parent:
            total = totals[land, r["commit"], ";".join(f"{c['object_id']}.{c['func_name']}" for c in reversed(chain))]
            for k, value in enumerate((1, r["duration_ns"], r["duration_ns"] - inner[land, span])):
                total[k] += value
    same(jobs.call_path_profile(spark, base), [(*key, *total) for key, total in totals.items()])


def test_scenarios(spark, base):
    spans = first_copies(base, "trace_id")
    traces = defaultdict(lambda: (set(), []))
    for (land, _), r in spans.items():
        parent = spans.get((land, r["parent_span_id"]))
        calls, starts = traces[land, r["trace_id"]]
        calls.add((parent and (parent["object_id"], parent["func_name"]), r["object_id"], r["func_name"]))
        starts.append(r["start_ns"])
    groups = defaultdict(list)
    for (land, trace), (calls, starts) in traces.items():
        groups[land, frozenset(calls)].append((trace, min(starts), max(starts)))
    expected = [(land, min(t[0] for t in own), len(own), len(calls), min(t[1] for t in own), max(t[2] for t in own)) for (land, calls), own in groups.items()]
    same(jobs.trace_scenarios(spark, base), expected)
