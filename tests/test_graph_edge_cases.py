"""Small whole tenants that pin down the merge rules of the communication graph."""

import pytest

from spanscope.plans import all_tenants, service
from spanscope.sources.spans import normalize_spans
from tests.conftest import raw_spans


def tenant(spark, rows):
    full = [("T", sid, parent, obj, "e", "f", start, dur, None) for sid, parent, obj, start, dur in rows]
    return normalize_spans(raw_spans(spark, full))


def tuples(df):
    return sorted(
        (r.source_id, r.target_id, r.is_bidirectional, r.from_ns, r.to_ns, r.request_count,
         r.function_count, r.execution_time)
        for r in df.collect()
    )


@pytest.mark.parametrize(
    "rows,expected",
    [
        # A parent stored twice doubles its children's calls.
        ([("p", "", "A", 1, 9), ("p", "", "A", 1, 9), ("c", "p", "B", 2, 3)], [("A", "B", False, 2, 5, 2, 1, 6)]),
        # A reverse edge starting at 0 does not pull the start bound down.
        ([("p", "", "A", 1, 9), ("c", "p", "B", 5, 1), ("d", "c", "A", 0, 2)], [("A", "B", True, 5, 6, 2, 2, 3)]),
        # An empty object id reads as "no reverse edge".
        ([("p", "", "", 1, 9), ("c", "p", "A", 2, 4), ("d", "c", "", 3, 1)],
         [("", "A", True, 2, 6, 2, 2, 5), ("A", "", False, 2, 6, 2, 2, 5)]),
        # Orientation is bytewise: 'Z' sorts before 'a'.
        ([("p", "", "a", 1, 9), ("c", "p", "Z", 2, 4), ("d", "c", "a", 3, 1)], [("Z", "a", True, 2, 6, 2, 2, 5)]),
        # Two different edges can share one id.
        ([("p", "", "a-b", 1, 9), ("c", "p", "c", 2, 1), ("q", "", "a", 1, 9), ("d", "q", "b-c", 2, 1)],
         [("a", "b-c", False, 2, 3, 1, 1, 1), ("a-b", "c", False, 2, 3, 1, 1, 1)]),
    ],
)
def test_merge_rules(spark, rows, expected):
    spans = tenant(spark, rows)
    assert tuples(service.communication_graph(spans, "T")) == sorted(expected)
    assert tuples(all_tenants.communication_graph_all(spans)) == sorted(expected)


def test_bucket_is_exact_integer_floor(spark):
    spans = tenant(spark, [("s", "", "A", 1704067209999999999, 1)])
    rows = all_tenants.span_timeline_all(spans).collect()
    assert [r.epoch_ns for r in rows] == [1704067200000000000]


def test_tenant_with_span_id_reused_elsewhere(spark, hand_spans):
    # Tenant L2 reuses span id s1; L1's orphan with parent 'gone' must not join L2's span.
    got = all_tenants.communication_graph_all(hand_spans).where("landscape = 'L2'")
    assert tuples(got) == [("X", "Y", False, 120, 126, 1, 1, 6)]
