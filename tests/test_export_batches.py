"""Collector export batches: Spark parsing equals a plain-Python parse of the same payloads."""

import json
import os
import re

import pyarrow.parquet as pq
import pytest

from spanscope import jobs

ATTRS = {"viz.object.id": 0, "viz.entity.id": 1, "code.function": 2, "vcs.ref.head.revision": 3}


def as_int(v):
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str) and re.fullmatch(r"-?[0-9]{1,19}", v):
        n = int(v)
        return n if -(2**63) <= n < 2**63 else None
    return None


def brute_force(path):
    rows = pq.read_table(path).to_pylist()
    first = {}
    for r in sorted(rows, key=lambda r: (r["received_at"], r["attempt"])):
        first.setdefault(r["batch_id"], r)
    out = []
    for bid, r in first.items():
        try:
            doc = json.loads(r["payload"])
        except ValueError:
            continue
        if not isinstance(doc, dict) or doc.get("resourceSpans") is None:
            continue
        for rs in doc["resourceSpans"] or []:
            for ss in rs.get("scopeSpans") or []:
                for s in ss.get("spans") or []:
                    sid = s.get("spanId") or ""
                    start, end = as_int(s.get("startTimeUnixNano")), as_int(s.get("endTimeUnixNano"))
                    if sid == "" or start is None or end is None or end < start:
                        continue
                    vals = ["", "", "", ""]
                    for a in s.get("attributes") or []:
                        if a.get("key") in ATTRS and vals[ATTRS[a["key"]]] == "":
                            vals[ATTRS[a["key"]]] = (a.get("value") or {}).get("stringValue") or ""
                    out.append((bid, r["landscape_token"], sid, s.get("parentSpanId") or "", vals[0], vals[1],
                                vals[2], start, end - start, vals[3]))
    return sorted(out, key=repr)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_plain_python(spark, data_dir, scale):
    base = os.path.join(data_dir, scale)
    got = sorted((tuple(r) for r in jobs.ingest_export_batches(spark, base).collect()), key=repr)
    assert got == brute_force(os.path.join(base, "export_batches.parquet"))
    assert len(got) > 0


def test_streaming_ingestion_equals_batch_after_restart(spark, data_dir):
    import tempfile
    import time

    from spanscope.schema import EXPORT_BATCH_SCHEMA
    from spanscope.streaming import jobs as sj
    from spanscope.streaming.common import file_stream

    path = os.path.join(data_dir, "odd", "export_batches.parquet")
    table = pq.read_table(path).sort_by("received_at")
    src = tempfile.mkdtemp(prefix="spanscope-eb-src-")
    work = tempfile.mkdtemp(prefix="spanscope-eb-")
    half = table.num_rows // 2

    def run():
        return sj.run_stream_ingest_export_batches(
            file_stream(spark, src, EXPORT_BATCH_SCHEMA, max_files=1), "export_stream_check",
            f"{work}/accepted", f"{work}/cp", f"{work}/q",
        )

    pq.write_table(table.slice(0, half), os.path.join(src, "a.parquet"))
    run()
    time.sleep(0.01)
    # Redeliveries in the second file of batches already ingested must not come back.
    pq.write_table(table.slice(half), os.path.join(src, "b.parquet"))
    got = sorted((tuple(r) for r in run().collect()), key=repr)
    assert got == brute_force(path)


def test_trailing_text_overflowing_times_and_all_attributes(spark):
    """Payloads made up for the test."""
    import json

    from spanscope.sources.export_batches import parse_export_batches, to_stored_spans

    def payload(span, rest=""):
        return json.dumps({"resourceSpans": [{"scopeSpans": [{"spans": [span]}]}]}) + rest

    attributes = [{"key": k, "value": {"stringValue": v}} for k, v in [("host.name", "h1"), ("code.function", "f"), ("host.name", "h2")]]
    good = {"spanId": "s1", "startTimeUnixNano": "5", "endTimeUnixNano": "9", "attributes": attributes}
    long = {"spanId": "s2", "startTimeUnixNano": str(-(2**62)), "endTimeUnixNano": str(2**62 + 2**61)}
    rows = [(1, "t", payload(good)), (2, "t", payload(good, " and more")), (3, "t", payload(long)), (4, "t", payload({**good, "startTimeUnixNano": "5\n"}))]
    batches = spark.createDataFrame(rows, "batch_id long, landscape_token string, payload string").selectExpr("*", "timestamp'2026-10-01' received_at", "1 attempt")
    accepted, rejected = parse_export_batches(batches)
    stored = to_stored_spans(accepted).collect()
    assert [r.attributes for r in stored] == [{"host.name": "h1", "code.function": "f"}]
    assert sorted((r.batch_id, r.reason) for r in rejected.collect()) == [(2, "invalid_payload"), (3, "bad_time"), (4, "bad_time")]
