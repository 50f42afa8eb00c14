"""The restored span table and the trace archive, against a plain replay and the collector's own input."""

import datetime
import json
import os

import pytest
from pyspark.sql import functions as F

from spanscope import jobs
from spanscope.sources import archive
from spanscope.sources.export_batches import parse_export_batches
from spanscope.sources.spans import normalize_spans, read_table
from tests.conftest import raw_spans


def at(minute):
    return datetime.datetime(2026, 10, 1, 12, minute)


def request(token, minute, method="DELETE", route="trace-data"):
    return (minute, at(minute), method, route, token, None, None, "", "c")


def payload(*spans):
    resource = {"attributes": [{"key": "service.name", "value": {"stringValue": "shop"}}]}
    return json.dumps({"resourceSpans": [{"resource": resource, "scopeSpans": [{"spans": list(spans)}]}]})


def test_restored_tables_equal_a_replay_in_order(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    accepted, _ = parse_export_batches(read_table(spark, base, "export_batches"))
    collected = normalize_spans(read_table(spark, base, "trace_spans"), keep=["ingested_at"])
    events = [(r.ingested_at, 0, r.landscape, r.span_id) for r in collected.select("ingested_at", "landscape", "span_id").collect()]
    events += [(r.arrived_at, 0, r.landscape, r.span_id) for r in accepted.select("arrived_at", "landscape", "span_id").collect()]
    deletions = read_table(spark, base, "api_requests").where("method = 'DELETE' and route = 'trace-data' and landscape_token <> ''")
    events += [(r.requested_at, 1, r.landscape_token, None) for r in deletions.collect()]
    store = {}
    for time, deletes, tenant, span_id in sorted(events, key=lambda e: e[:2]):
        if deletes:
            store.pop(tenant, None)
        else:
            store.setdefault(tenant, []).append((tenant, span_id, time))
    found = [tuple(r) for r in jobs.restore_span_store(spark, base).select("landscape", "span_id", "arrived_at").collect()]
    assert sorted(found) == sorted(row for rows in store.values() for row in rows) and found


def test_archive_keeps_odd_names_and_attributes(spark, tmp_path):
    # Names made up to need escapes in folder names and in JSON.
    raw = raw_spans(spark, [("a/b:'c", "s1", "", "o\n ", "e", "f", 2**62, 2**62, "c"), ("a/b:'c ", "s1", "", "ö", "e", "f", -5, 5, None)])
    raw = raw.withColumn("attributes", F.map_concat("attributes", F.create_map(F.lit("viz.object.id"), F.lit("wrong"), F.lit("none"), F.lit(None).cast("string"))))
    archive.write_archive(archive.trace_requests(raw), str(tmp_path / "archive"))
    found = {r.landscape: json.loads(r.payload) for r in archive.read_archive(spark, str(tmp_path / "archive")).collect()}
    assert set(found) == {"a/b:'c", "a/b:'c "}
    span = found["a/b:'c"]["resourceSpans"][0]["scopeSpans"][0]["spans"][0]
    attributes = {a["key"]: a["value"]["stringValue"] for a in span["attributes"]}
    assert attributes == {"viz.object.id": "o\n ", "viz.entity.id": "e", "code.function": "f", "vcs.ref.head.revision": "c", "none": ""}
    assert (span["startTimeUnixNano"], span["endTimeUnixNano"], span["status"]["code"]) == (str(2**62), str(2**63), 0)


def test_archive_deals_spans_out_once(spark, tmp_path):
    raw = raw_spans(spark, [("L", "a", "", "A", "e", "f", 0, 9, None), ("M", "b", "a", "B", "e", "g", 1, 5, None)])
    requests = archive.trace_requests(raw)
    assert requests._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    archive.write_archive(requests, str(tmp_path / "archive"))
    assert len(list(tmp_path.glob("archive/landscape=*/*.txt.gz"))) == 2
