"""Call cycles, layers and host clocks against plain Python over the same rows."""

import os
import random
from collections import defaultdict

from spanscope import jobs
from spanscope.plans.clocks import clock_offsets
from spanscope.sources.spans import normalize_spans, read_table
from tests.oracle import rows_of_spark


def plain_layers(edges):
    calls = defaultdict(lambda: defaultdict(set))
    for land, commit, source, target in edges:
        calls[land, commit][source].add(target)
        calls[land, commit][target]
    out = []
    for scope, graph in calls.items():
        reach = {}
        for node in graph:
            seen, todo = set(), [node]
            while todo:
                new = graph[todo.pop()] - seen
                seen |= new
                todo += new
            reach[node] = seen
        group = {a: frozenset({a} | {b for b in reach[a] if a in reach[b]}) for a in graph}

        def layer(own):
            called = {group[b] for a in own for b in graph[a]} - {own}
            return 1 + max(map(layer, called)) if called else 0

        depth = {own: layer(own) for own in set(group.values())}
        out += [(*scope, node, min(group[node], key=str.encode), len(group[node]), depth[group[node]]) for node in graph]
    return sorted(out, key=repr)


def test_layers_of_stored_calls(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    edges = jobs.directed_edges(spark, base).select("landscape", "commit_hash", "source_id", "target_id").collect()
    assert rows_of_spark(jobs.architecture_layers(spark, base)) == plain_layers([tuple(e) for e in edges])


def plain_offsets(pairs):
    """``pairs`` maps (tenant, a, b) to (n, gap); the best pairs connect hosts first."""
    place = {}
    for (land, a, b), (_, gap) in sorted(pairs.items(), key=lambda p: (-p[1][0], p[0][1], p[0][2])):
        groups = [place.setdefault((land, host), {host: 0}) for host in (a, b)]
        if groups[0] is not groups[1]:
            shift = groups[0][a] + gap - groups[1][b]
            groups[0].update({host: own + shift for host, own in groups[1].items()})
            place.update({(land, host): groups[0] for host in groups[1]})
    return {(land, host): group[host] - group[min(group)] for (land, host), group in place.items()}


def test_random_hosts(spark):
    rnd = random.Random(4)
    pairs = {}
    for _ in range(120):
        a, b = sorted(rnd.sample(range(40), 2))
        pairs[rnd.choice("LM"), f"h{a:02}", f"h{b:02}"] = (rnd.randint(1, 6), rnd.randint(-1000, 1000))
    gaps = spark.createDataFrame([(*key, *value) for key, value in pairs.items()], "landscape string, a string, b string, n long, gap long")
    assert {(r.landscape, r.host_name): r.clock_offset_ns for r in clock_offsets(gaps).collect()} == plain_offsets(pairs)
    assert clock_offsets(gaps.limit(0)).count() == 0


def test_clocks_of_stored_spans(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    spans = [(r, (r.attributes or {}).get("host.name") or "") for r in normalize_spans(read_table(spark, base, "trace_spans")).collect()]
    parents, values = defaultdict(list), defaultdict(list)
    for r, host in spans:
        parents[r.landscape, r.span_id].append((host, r.start_ns + r.duration_ns // 2))
    for r, host in spans:
        for other, middle in parents.get((r.landscape, r.parent_span_id), []) if r.parent_span_id else []:
            if host and other and host != other:
                own = r.start_ns + r.duration_ns // 2
                values[r.landscape, min(host, other), max(host, other)].append(own - middle if host > other else middle - own)
    offsets = plain_offsets({key: (len(v), sorted(v)[(len(v) + 1) // 2 - 1]) for key, v in values.items()})
    expected = [(r.landscape, r.span_id, host, r.start_ns, o := offsets.get((r.landscape, host), 0), r.start_ns - o) for r, host in spans]
    assert rows_of_spark(jobs.align_host_clocks(spark, base)) == sorted(expected, key=repr) and any(offsets.values())
