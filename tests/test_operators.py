"""Small operators and column helpers."""

from pyspark.sql import functions as F

from spanscope.functions import floor_div, log2_bucket, span_end, time_bucket
from spanscope.operators.breakdown import filter_endpoint_pair
from spanscope.operators.edges import metrics_map


def test_time_bucket_floors_exactly(spark):
    df = spark.createDataFrame([(1704067209999999999,), (0,), (-1,), (49,), (50,)], "v bigint")
    got = [r[0] for r in df.select(time_bucket("v", 50)).collect()]
    assert got[0] == 1704067209999999950 and got[1:] == [0, -50, 0, 50]


def test_floor_div_and_span_end(spark):
    df = spark.createDataFrame([(-7, 3), (7, 3), (1999, 1)], "s bigint, d bigint")
    assert [r[0] for r in df.select(floor_div("s", 2)).collect()] == [-4, 3, 999]
    assert [r[0] for r in df.select(span_end("s", "d")).collect()] == [-4, 10, 2000]


def test_log2_bucket_boundaries(spark):
    vals = [0, 1, 2, 3, 4, 1023, 1024, 2**62, 2**63 - 1]
    df = spark.createDataFrame([(v,) for v in vals], "v bigint")
    assert [r[0] for r in df.select(log2_bucket("v")).collect()] == [-1, 0, 1, 1, 2, 9, 10, 62, 62]


def test_filter_endpoint_pair(spark):
    calls = spark.createDataFrame(
        [("A", "B"), ("B", "A"), ("A", "A"), ("A", "C")], "source_id string, target_id string"
    )
    assert sorted(map(tuple, filter_endpoint_pair(calls, "A", "B").collect())) == [("A", "B"), ("B", "A")]
    assert list(map(tuple, filter_endpoint_pair(calls, "A", "A").collect())) == [("A", "A")]


def test_metrics_map(spark):
    df = spark.createDataFrame([(3, 2, 35)], "request_count bigint, function_count bigint, execution_time bigint")
    row = df.select(metrics_map().alias("m")).collect()[0].m
    assert row == {"requestCount": 3.0, "functionCount": 2.0, "executionTime": 35.0}
    assert df.select(F.map_keys(metrics_map())).collect()[0][0] == ["requestCount", "functionCount", "executionTime"]
