"""Periods of steady call share against all possible divisions of short series."""

import os
import random
from collections import Counter, defaultdict
from itertools import combinations
from math import log

from spanscope import jobs
from spanscope.plans.shifts import HOUR_NS, edge_traffic_shifts
from tests.oracle import rows_of_spark

SPANS = "landscape string, span_id string, parent_span_id string, object_id string, entity_id string, func_name string, start_ns long, duration_ns long, commit_hash string"


def calls_per_hour(spark, counts):
    """Spans of which each object in ``counts`` gets so many calls in each hour from one caller."""
    rows = [("L", "top", "", "caller", "e", "f", 0, 1, "")]
    for target, hours in counts.items():
        rows += [("L", f"{target}{hour}-{k}", "top", target, "e", "f", hour * HOUR_NS + k, 1, "c" * (k % 2)) for hour, n in enumerate(hours) for k in range(n)]
    return spark.createDataFrame(rows, SPANS)


def cheapest_division(calls, totals):
    slots, best = len(calls), None
    for more in range(slots):
        for cuts in combinations(range(1, slots), more):
            ends = [0, *cuts, slots]
            sums = [(sum(calls[a:b]), sum(totals[a:b])) for a, b in zip(ends, ends[1:])]
            cost = sum(3 * log(slots) - (2 * s * log(s / w) if s else 0) for s, w in sums)
            if best is None or cost < best[0] - 1e-9:
                best = cost, ends[:-1], sums
    return best[1:]


def test_all_divisions_of_short_series(spark):
    rnd = random.Random(4)
    for _ in range(6):
        slots = rnd.choice([1, 2, 7, 9])
        counts = {name: [rnd.choice([0, 0, 1, 5, 20, 60]) for _ in range(slots)] for name in "abcd"}
        counts["mirrored"] = [20, 0, 20, 0, 20, 0, 20, 0, 20][:slots]
        totals = [sum(hours) for hours in zip(*counts.values())]
        busy = [k for k, n in enumerate(totals) if n]
        expected = []
        for name, hours in counts.items():
            if any(hours):
                starts, sums = cheapest_division([hours[k] for k in busy], [totals[k] for k in busy])
                lengths = [b - a for a, b in zip(starts, [*starts[1:], len(busy)])]
                expected += [("L", "caller", name, busy[a] * HOUR_NS, n, s, w, round(s / w, 6)) for a, n, (s, w) in zip(starts, lengths, sums)]
        assert rows_of_spark(edge_traffic_shifts(calls_per_hour(spark, counts))) == sorted(expected, key=repr)


def test_planted_shift_is_dated(spark):
    rnd = random.Random(5)
    counts = {"steady": [rnd.randint(40, 60) for _ in range(60)], "release": [rnd.randint(1, 3) for _ in range(37)] + [rnd.randint(25, 35) for _ in range(23)]}
    counts["even"] = [a + b for a, b in zip(*counts.values())]
    found = defaultdict(list)
    for r in edge_traffic_shifts(calls_per_hour(spark, counts)).collect():
        found[r.target_id].append(r.period_start_ns // HOUR_NS)
    assert found["even"] == [0] and sorted(found["release"]) == [0, 37]


def test_periods_of_stored_calls_cover_each_history(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    calls = jobs.span_calls_all(spark, base).select("landscape", "source_id", "target_id", "start_ns").collect()
    hours, edges = defaultdict(set), Counter()
    for land, source, target, start in calls:
        hours[land].add(start // HOUR_NS)
        edges[land, source, target] += 1
    slots, counted = Counter(), Counter()
    for r in jobs.edge_traffic_shifts(spark, base).collect():
        slots[r.landscape, r.source_id, r.target_id] += r.slot_count
        counted[r.landscape, r.source_id, r.target_id] += r.call_count
    assert counted == edges and slots == {edge: len(hours[edge[0]]) for edge in edges}
