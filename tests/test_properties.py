"""Invariants of the service queries on small random span tables."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from spanscope.plans import all_tenants, service
from spanscope.sources.spans import normalize_spans
from tests.conftest import raw_spans

OBJECTS = ["A", "B", "C", "a"]
FUNCS = ["f", "g"]


@st.composite
def tenants(draw):
    n = draw(st.integers(min_value=1, max_value=14))
    rows = []
    for i in range(n):
        parent = draw(st.sampled_from(["", "missing"] + [f"s{j}" for j in range(n)]))
        rows.append((
            draw(st.sampled_from(["T", "U"])),
            f"s{i}",
            parent,
            draw(st.sampled_from(OBJECTS)),
            draw(st.sampled_from(["e1", "e2"])),
            draw(st.sampled_from(FUNCS)),
            draw(st.integers(min_value=1, max_value=400)),
            draw(st.integers(min_value=0, max_value=50)),
            draw(st.sampled_from([None, "", "c1"])),
        ))
    # Some rows stored twice, as the collector does.
    dup = draw(st.lists(st.integers(min_value=0, max_value=n - 1), max_size=2))
    return rows + [rows[i] for i in dup]


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=tenants(), bucket=st.sampled_from([7, 50, 100]))
def test_timeline_counts_add_up(spark, rows, bucket):
    spans = normalize_spans(raw_spans(spark, rows))
    got = service.span_timeline(spans, "T", bucket_ns=bucket, newest_ns=0, oldest_ns=10**6)
    expected = sum(1 for r in rows if r[0] == "T" and (r[8] or "") == "")
    assert sum(r.span_count for r in got.collect()) == expected


@SETTINGS
@given(rows=tenants())
def test_graph_has_one_row_per_pair_and_matches_breakdown(spark, rows):
    spans = normalize_spans(raw_spans(spark, rows)).cache()
    graph = service.communication_graph(spans, "T", 0, 300).collect()
    pairs = [frozenset((r.source_id, r.target_id)) for r in graph]
    assert len(pairs) == len(set(pairs))
    for r in graph:
        calls = service.function_calls(spans, "T", r.source_id, r.target_id, 0, 299).collect()
        factor = 2 if r.source_id == r.target_id else 1
        assert r.request_count == factor * sum(c.call_count for c in calls)
        assert r.execution_time == factor * sum(c.execution_time for c in calls)
        if r.source_id != r.target_id:
            flipped = service.function_calls(spans, "T", r.target_id, r.source_id, 0, 299).collect()
            assert sorted((c.id, c.name, not c.is_forward, c.call_count, c.execution_time) for c in flipped) == sorted(
                tuple(c) for c in calls
            )
    spans.unpersist()


@SETTINGS
@given(rows=tenants())
def test_other_tenants_change_nothing(spark, rows):
    only_t = [r for r in rows if r[0] == "T"]
    both = normalize_spans(raw_spans(spark, rows))
    alone = normalize_spans(raw_spans(spark, only_t))
    assert sorted(map(tuple, service.communication_graph(both, "T").collect())) == sorted(
        map(tuple, service.communication_graph(alone, "T").collect())
    )
    whole = all_tenants.communication_graph_all(both).where("landscape = 'T'").drop("landscape", "commit_hash")
    assert sorted(map(tuple, whole.where("true").collect())) == sorted(
        map(tuple, all_tenants.communication_graph_all(alone).drop("landscape", "commit_hash").collect())
    )
