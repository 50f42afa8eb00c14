"""Communication graphs computed span by span in plain Python, to compare the jobs with."""

import os
from collections import defaultdict

import pyarrow.parquet as pq

HOUR_NS = 3600 * 10**9


def calls(base, vertex="object_id"):
    """(tenant, commit, caller, callee, entity, function, start, duration) of every parent-child pair."""
    columns = ["landscape_token", "span_id", "parent_span_id", vertex, "entity_id", "func_name", "start_ns", "duration_ns", "attributes"]
    spans = [r for r in pq.read_table(os.path.join(base, "trace_spans.parquet"), columns=columns).to_pylist() if r["span_id"]]
    stored = defaultdict(list)
    for r in spans:
        stored[r["landscape_token"], r["span_id"]].append(r[vertex] or "")
    found = []
    for r in spans:
        commit = dict(r["attributes"]).get("vcs.ref.head.revision") or ""
        for caller in stored.get((r["landscape_token"], r["parent_span_id"] or ""), []):
            found.append((r["landscape_token"], commit, caller, r[vertex] or "", r["entity_id"] or "", r["func_name"] or "", r["start_ns"], r["duration_ns"]))
    return found


class Direction:
    """What is known about the calls from one vertex to another."""

    def __init__(self):
        self.calls, self.functions, self.time, self.starts, self.ends = 0, set(), 0, [], []

    def add(self, function, start, duration):
        self.calls += 1
        self.functions.add(function)
        self.time += duration
        self.starts.append(start)
        self.ends.append(start + duration)


def merged(found, key=lambda call: call[:2]):
    """Rows of the merged graph: key, source, target, id, name, both ways, from, to, calls, functions, time."""
    groups = defaultdict(lambda: defaultdict(Direction))
    for call in found:
        groups[key(call)][call[2], call[3]].add(*call[5:8])
    rows = []
    for group, edges in groups.items():
        for (source, target), there in edges.items():
            back = edges[target, source] if (target, source) in edges else None
            answered = back is not None and target != ""
            if answered and source.encode() > target.encode():
                continue  # told by the other direction's row
            both = [there] + ([back] if back else [])
            first, last = min(there.starts), max(there.ends)
            if back:
                first, last = min(first, min(back.starts) or first), max(last, max(back.ends))
            totals = sum(d.calls for d in both), sum(len(d.functions) for d in both), sum(d.time for d in both)
            rows.append((*group, source, target, f"{source}-{target}", f"{source} - {target}", answered, first, last, *totals))
    return rows


def summary(rows, width=2):
    """Per key: edges, time bounds, least and most of each metric."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[:width]].append(row[width:])
    result = []
    for group, edges in groups.items():
        spread = [float(f(e[k] for e in edges)) for k in (7, 8, 9) for f in (min, max)]
        result.append((*group, len(edges), min(e[5] for e in edges), max(e[6] for e in edges), *spread))
    return result
