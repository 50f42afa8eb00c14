import pytest

from spanscope.plans import service


def graph_tuples(df):
    return sorted(
        (r.source_id, r.target_id, r.is_bidirectional, r.from_ns, r.to_ns,
         r.request_count, r.function_count, r.execution_time)
        for r in df.collect()
    )


@pytest.mark.parametrize(
    "kwargs,expected",
    [
        ({}, [("A", "A", True, 160, 167, 2, 2, 14), ("A", "B", True, 110, 150, 3, 2, 35),
              ("B", "C", False, 145, 148, 1, 1, 3), ("D", "C", False, 200, 230, 1, 1, 30)]),
        ({"from_ns": 115, "to_ns": 200}, [("A", "A", True, 160, 167, 2, 2, 14),
                                          ("A", "B", True, 115, 150, 2, 2, 15),
                                          ("B", "C", False, 145, 148, 1, 1, 3)]),
        ({"from_ns": 115, "to_ns": 140}, [("B", "A", False, 115, 120, 1, 1, 5)]),
        ({"commit": "c1"}, [("A", "C", False, 170, 178, 1, 1, 8)]),
        ({"landscape": "L2"}, [("X", "Y", False, 120, 126, 1, 1, 6)]),
        ({"landscape": "none"}, []),
    ],
)
def test_communication_graph_cases(hand_spans, kwargs, expected):
    args = {"landscape": "L1", **kwargs}
    assert graph_tuples(service.communication_graph(hand_spans, **args)) == sorted(expected)


def test_graph_labels(hand_spans):
    rows = service.communication_graph(hand_spans, "L1").where("source_id = 'A' and target_id = 'B'").collect()
    assert rows[0].id == "A-B" and rows[0].name == "A - B"


@pytest.mark.parametrize(
    "kwargs,expected",
    [
        ({"bucket_ns": 50}, [(100, 5), (150, 1), (200, 1), (300, 1)]),
        ({"bucket_ns": 50, "newest_ns": 150, "oldest_ns": 100}, [(200, 1), (300, 1)]),
        ({"bucket_ns": 50, "newest_ns": 200, "oldest_ns": 150}, [(100, 5), (300, 1)]),
        ({"bucket_ns": 50, "oldest_ns": 150}, [(100, 5), (150, 1), (200, 1), (300, 1)]),
        ({"bucket_ns": 50, "newest_ns": 70}, [(100, 2), (150, 1), (200, 1), (300, 1)]),
        ({"bucket_ns": 150}, [(150, 2), (300, 1)]),
    ],
)
def test_span_timeline_cases(hand_spans, kwargs, expected):
    rows = service.span_timeline(hand_spans, "L1", **kwargs).collect()
    assert [(r.epoch_ns, r.span_count) for r in rows] == expected


@pytest.mark.parametrize(
    "kwargs,expected",
    [
        ({"source_id": "A", "target_id": "B"}, [("eA2", "load", False, 1, 5), ("eB1", "load", True, 2, 30)]),
        ({"source_id": "B", "target_id": "A"}, [("eA2", "load", True, 1, 5), ("eB1", "load", False, 2, 30)]),
        ({"source_id": "A", "target_id": "A"}, [("eA3", "helper", True, 1, 7)]),
        ({"source_id": "D", "target_id": "C", "to_ns": 200}, [("eC1", "save", True, 1, 30)]),
        ({"source_id": "A", "target_id": "D"}, []),
    ],
)
def test_function_calls_cases(hand_spans, kwargs, expected):
    rows = service.function_calls(hand_spans, "L1", **kwargs).collect()
    got = sorted((r.id, r.name, r.is_forward, r.call_count, r.execution_time) for r in rows)
    assert got == sorted(expected)


def test_summary(hand_spans):
    row = service.communication_summary(service.communication_graph(hand_spans, "L1")).collect()[0]
    assert (row.edge_count, row.from_ns, row.to_ns) == (4, 110, 230)
    assert (row.request_count_min, row.request_count_max) == (1.0, 3.0)
    assert (row.function_count_min, row.function_count_max) == (1.0, 2.0)
    assert (row.execution_time_min, row.execution_time_max) == (3.0, 35.0)


def test_summary_of_empty_graph(hand_spans):
    row = service.communication_summary(service.communication_graph(hand_spans, "none")).collect()[0]
    assert row.edge_count == 0 and row.from_ns is None and row.request_count_max is None


@pytest.mark.parametrize(
    "call",
    [
        lambda s: service.span_timeline(s, "L1", bucket_ns=0),
        lambda s: service.span_timeline(s, "L1", newest_ns=-1),
        lambda s: service.span_timeline(s, ""),
        lambda s: service.communication_graph(s, "L1", from_ns=-5),
        lambda s: service.function_calls(s, "L1", "", "A"),
        lambda s: service.function_calls(s, "L1", "A", ""),
    ],
)
def test_invalid_arguments(hand_spans, call):
    with pytest.raises(ValueError):
        call(hand_spans)


def test_cursor_end_past_long_range_keeps_only_older_spans(hand_spans):
    rows = service.span_timeline(hand_spans, "L1", bucket_ns=50, newest_ns=2**63 - 1, oldest_ns=150).collect()
    assert [(r.epoch_ns, r.span_count) for r in rows] == [(100, 5)]
