"""Every job built on the merged communication graph, against graphs computed in plain Python."""

import os
from collections import defaultdict

import pytest

from spanscope import jobs
from tests import graph_model as model
from tests.oracle import rows_of_spark


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def calls(base):
    return model.calls(base)


@pytest.fixture(scope="module")
def graph(calls):
    return model.merged(calls)


def same(found, expected):
    assert rows_of_spark(found) == sorted(expected, key=repr)


def test_one_tenant(spark, base, graph):
    own = [row for row in graph if row[:2] == ("007", "")]
    same(jobs.communication_graph(spark, base), [row[2:] for row in own])
    same(jobs.communication_summary(spark, base), [row[2:] for row in model.summary(own)] or [(0, *[None] * 8)])


@pytest.mark.parametrize("job", ["communication_graph_all", "stream_communication_graph"])
def test_all_tenants(spark, base, graph, job):
    same(getattr(jobs, job)(spark, base), graph)


@pytest.mark.parametrize("job", ["communication_graph_windows", "stream_communication_graph_windows"])
def test_windows(spark, base, calls, job):
    hour = model.HOUR_NS
    same(getattr(jobs, job)(spark, base), model.merged(calls, lambda c: (*c[:2], c[6] // hour * hour)))


def test_summaries(spark, base, graph):
    same(jobs.summary_flat_all(spark, base), model.summary(graph))


def test_top_edges(spark, base, graph):
    groups = defaultdict(list)
    for row in graph:
        groups[row[:2]].append((-row[9], -row[11], row[2].encode(), row[3].encode()))
    expected = []
    for group, edges in groups.items():
        for rank, (count, time, source, target) in enumerate(sorted(edges)[:10], 1):
            expected.append((*group, rank, source.decode(), target.decode(), -count, -time))
    same(jobs.top_edges(spark, base), expected)


@pytest.mark.parametrize("job", ["function_calls_all", "stream_function_calls"])
def test_functions_of_every_edge(spark, base, calls, graph, job):
    ends = defaultdict(set)
    for row in graph:
        ends[(*row[:2], frozenset(row[2:4]))].add(row[2:4])
    totals = defaultdict(lambda: [0, 0])
    for land, commit, caller, callee, entity, function, _, duration in calls:
        for source, target in ends[land, commit, frozenset((caller, callee))]:
            total = totals[land, commit, source, target, entity, function, callee == target]
            total[0] += 1
            total[1] += duration
    same(getattr(jobs, job)(spark, base), [(*key, *total) for key, total in totals.items()])


def test_services(spark, base):
    same(jobs.service_graph(spark, base), model.merged(model.calls(base, "service_name")))


def test_request_replay(spark, base, calls):
    own = defaultdict(list)
    for call in calls:
        own[call[:2]].append(call)
    asked = jobs.parse_requests(spark, base).where("route = 'communication' and status = 'ok'")
    expected, known = [], {}
    for r in asked.collect():
        question = r.landscape_token, r.commit, r.from_ns, r.to_ns
        if question not in known:
            known[question] = model.merged([c for c in own[question[:2]] if r.from_ns <= c[6] and (r.to_ns is None or c[6] < r.to_ns)])
        expected += [(r.request_id, *row[2:]) for row in known[question]]
    same(jobs.answer_communication_requests(spark, base), expected)


def test_time_bounds_of_whole_table_forms(spark, hand_spans):
    from spanscope.plans import all_tenants, service

    graph = all_tenants.communication_graph_all(hand_spans, from_ns=115, to_ns=170).where("landscape = 'L1' and commit_hash = ''")
    same(graph.drop("landscape", "commit_hash"), rows_of_spark(service.communication_graph(hand_spans, "L1", 115, 170)))
    functions = all_tenants.function_calls_all(hand_spans, from_ns=115, to_ns=160).where("landscape = 'L1' and commit_hash = '' and source_id = 'A' and target_id = 'B'")
    same(functions.select("id", "name", "is_forward", "call_count", "execution_time"), rows_of_spark(service.function_calls(hand_spans, "L1", "A", "B", 115, 160)))
