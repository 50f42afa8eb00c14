"""Database rows with JSON attribute text become canonical spans.

No database is started here; the conversion after the JDBC read is tested
on rows shaped like a database table.
"""

from spanscope.sources.jdbc import from_jdbc_rows
from spanscope.sources.spans import normalize_spans


def test_attribute_json_and_types(spark):
    rows = spark.createDataFrame(
        [
            ("007", "s1", "", "A", "e", "f", 10, 5, '{"vcs.ref.head.revision": "abc", "host.name": "h"}'),
            ("7", "s2", "s1", None, None, None, 11, 1, None),
            ("7", "", "s1", "B", "e", "f", 12, 1, "{}"),
        ],
        "landscape_token string, span_id string, parent_span_id string, object_id string, entity_id string, "
        "func_name string, start_ns bigint, duration_ns int, attributes string",
    )
    got = sorted(tuple(r) for r in normalize_spans(from_jdbc_rows(rows)).drop("attributes").collect())
    assert got == [("007", "s1", "", "A", "e", "f", 10, 5, "abc"), ("7", "s2", "s1", "", "", "", 11, 1, "")]


def test_column_case_does_not_matter_but_keys_must_exist(spark):
    import pytest

    from spanscope.sources.jdbc import from_jdbc_rows

    rows = spark.createDataFrame([("t", "s", 5)], "LANDSCAPE_TOKEN string, SPAN_ID string, START_NS long")
    found = from_jdbc_rows(rows).first()
    assert (found.landscape_token, found.span_id, found.start_ns) == ("t", "s", 5)
    with pytest.raises(ValueError, match="span_id"):
        from_jdbc_rows(rows.drop("SPAN_ID"))
