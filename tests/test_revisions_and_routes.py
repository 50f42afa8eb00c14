"""Filled-in commits and route footprints against plain walks over the same rows."""

import os
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from spanscope import jobs
from spanscope.operators.carry import carry_forward
from spanscope.plans.revisions import fill_missing_commits
from spanscope.plans.routes import route_footprint
from tests.oracle import rows_of_spark

COMMIT_ORDER = ["ingested_at", "start_ns", "parent_span_id", "service_name", "commit_hash"]
ROUTE_ORDER = ["ingested_at", "start_ns", "duration_ns", "parent_span_id", "object_id", "entity_id", "func_name", "route"]


def first_rows(rows, order):
    spans = {}
    for r in rows:
        key = (r["landscape"], r["span_id"])
        if r["span_id"] and (key not in spans or [r[c] for c in order] < [spans[key][c] for c in order]):
            spans[key] = r
    return spans


def first_on_the_way_up(spans, key, column):
    met = set()
    while key in spans and key not in met:
        if spans[key][column]:
            return key
        met.add(key)
        key = (key[0], spans[key]["parent_span_id"])


def plain_commits(rows):
    spans = first_rows(rows, COMMIT_ORDER)
    known = defaultdict(list)
    for (land, _), r in spans.items():
        if r["commit_hash"]:
            known[land, r["service_name"]].append((-r["start_ns"], r["commit_hash"]))
    for moments in known.values():
        moments.sort()
    out = []
    for key, r in spans.items():
        found, source = r["commit_hash"], "own"
        if not found:
            caller = first_on_the_way_up(spans, key, "commit_hash")
            found, source = (spans[caller]["commit_hash"], "caller") if caller else ("", "none")
        if not found:
            served = next((commit for at, commit in known[key[0], r["service_name"]] if -at <= r["start_ns"]), None)
            found, source = (served, "service") if served else ("", "none")
        out.append((*key, found, source))
    return sorted(out, key=repr)


def plain_footprint(rows):
    spans = first_rows(rows, ROUTE_ORDER)
    inner, requests, out = defaultdict(int), defaultdict(int), defaultdict(lambda: [0, set(), 0])
    for (land, _), r in spans.items():
        inner[land, r["parent_span_id"]] += r["duration_ns"]
        requests[land, r["route"]] += 1
    for key, r in spans.items():
        top = first_on_the_way_up(spans, key, "route")
        if top:
            total = out[key[0], spans[top]["route"], r["object_id"], r["entity_id"], r["func_name"]]
            total[0] += 1
            total[1].add(top)
            total[2] += r["duration_ns"] - inner[key]
    return sorted(((*k, n, len(tops), round(len(tops) / requests[k[:2]], 6), own) for k, (n, tops, own) in out.items()), key=repr)


def random_spans(spark, seed, count, broken):
    """Random call trees; a share of ``broken`` parents is missing or closes a cycle."""
    rnd = random.Random(seed)
    rows = []
    for k in range(count):
        parent = rnd.choice(["", "gone", f"s{rnd.randrange(count)}"]) if rnd.random() < broken else f"s{max(0, k - rnd.randint(1, 3))}"
        for _ in range(rnd.choice([1, 1, 2])):
            attributes = {"http.route": rnd.choice(["", "/a", "/b"])} if rnd.random() < 0.3 else {}
            commit = rnd.choice(["c1", "c2", "é"]) if rnd.random() < 0.2 else ""
            rows.append((rnd.choice(["L", "L", "l"]), f"s{k}", parent, rnd.choice("AB"), "e", "f", rnd.randint(0, 20), rnd.randint(0, 9), commit, attributes, rnd.randint(0, 2), rnd.choice("xyz")))
    schema = "landscape string, span_id string, parent_span_id string, object_id string, entity_id string, func_name string, start_ns long, duration_ns long, commit_hash string, attributes map<string,string>, ingested_at int, service_name string"
    return spark.createDataFrame(rows, schema)


def plain_rows(spans):
    rows = [r.asDict() for r in spans.collect()]
    for r in rows:
        r["route"] = r["attributes"].get("http.route", "")
    return rows


@pytest.mark.parametrize("seed,count,broken", [(1, 300, 0.3), (2, 200, 0.05), (3, 40, 1.0)])
def test_random_trees_with_cycles(spark, seed, count, broken):
    spans = random_spans(spark, seed, count, broken)
    assert rows_of_spark(fill_missing_commits(spans)) == plain_commits(plain_rows(spans))
    assert rows_of_spark(route_footprint(spans)) == plain_footprint(plain_rows(spans))


def test_no_spans(spark):
    spans = random_spans(spark, 1, 5, 0).limit(0)
    assert fill_missing_commits(spans).count() == route_footprint(spans).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_spans(spark, data_dir, folder):
    base = os.path.join(data_dir, folder)
    columns = ["landscape_token", "span_id", "attributes", *COMMIT_ORDER[:4], *ROUTE_ORDER[2:3], *ROUTE_ORDER[4:7]]
    rows = pq.read_table(os.path.join(base, "trace_spans.parquet"), columns=columns).to_pylist()
    for r in rows:
        attributes = dict(r.pop("attributes") or {})
        r.update(landscape=r.pop("landscape_token"), commit_hash=attributes.get("vcs.ref.head.revision") or "", route=attributes.get("http.route") or "")
        r.update({c: r[c] or "" for c in ["span_id", "parent_span_id", "service_name", *ROUTE_ORDER[4:7]]})
    filled = rows_of_spark(jobs.fill_missing_commits(spark, base))
    assert filled == plain_commits(rows) and {source for *_, source in filled} >= {"own", "caller"}
    assert rows_of_spark(jobs.route_footprint(spark, base)) == plain_footprint(rows)


def test_values_carry_over_many_ranges(spark):
    points = [("a", k, f"v{k}" if k % 700 == 5 else None) for k in range(3000)] + [("b", 1, None), ("b", 2, "w")]
    found = {(r.key, r.at): r.value for r in carry_forward(spark.createDataFrame(points, "key string, at long, value string"), ["key"], "at", "value").collect()}
    assert found == {("a", k): f"v{(k - 5) // 700 * 700 + 5}" if k >= 5 else None for k in range(3000)} | {("b", 1): None, ("b", 2): "w"}
