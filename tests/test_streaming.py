"""Streaming jobs: results after stops and restarts equal the batch answers."""

import os
import tempfile
import time
import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from spanscope.operators.calls import span_calls
from spanscope.plans import all_tenants
from spanscope.sources.spans import normalize_spans, read_raw_spans
from spanscope.streaming import graph as sg
from spanscope.streaming import jobs as sj
from spanscope.streaming.common import file_stream
from tests.conftest import HAND_ROWS, raw_spans
from tests.oracle import rows_of_spark

CHUNKS = 4


@pytest.fixture(scope="module")
def chunk_dir(data_dir):
    """The sf0.01 span table cut into files in arrival order, kept aside for feeding."""
    table = pq.read_table(os.path.join(data_dir, "sf0.01", "trace_spans.parquet"))
    table = table.sort_by("ingested_at")
    step = -(-table.num_rows // CHUNKS)
    folder = tempfile.mkdtemp(prefix="spanscope-chunks-")
    paths = []
    for i in range(CHUNKS):
        p = os.path.join(folder, f"chunk-{i}.parquet")
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


def feed(paths, upto):
    """A fresh source folder holding the first ``upto`` chunks (later ones are added by the test)."""
    src = tempfile.mkdtemp(prefix="spanscope-src-")
    add(paths, src, 0, upto)
    return src


def add(paths, src, start, stop):
    for i in range(start, stop):
        os.link(paths[i], os.path.join(src, os.path.basename(paths[i])))
        time.sleep(0.01)


def whole(spark, paths):
    return normalize_spans(read_raw_spans(spark, paths), with_attributes=False)


def test_timeline_survives_restart(spark, chunk_dir):
    src = feed(chunk_dir, 2)
    work = tempfile.mkdtemp(prefix="spanscope-tl-")

    def run():
        return sj.run_changelog(
            sj.span_timeline_query(file_stream(spark, src, max_files=1)),
            f"{work}/changes", f"{work}/cp", sj.TIMELINE_SCHEMA, ["landscape", "commit_hash", "epoch_ns"],
        )

    run()
    add(chunk_dir, src, 2, CHUNKS)
    got = run()
    want = all_tenants.span_timeline_all(whole(spark, chunk_dir))
    assert rows_of_spark(got) == rows_of_spark(want)


def test_graph_survives_restart_and_any_arrival_order(spark, chunk_dir):
    # Feed the newest chunk first so that many children arrive before their parents.
    order = list(reversed(chunk_dir))
    src = feed(order, 1)
    work = tempfile.mkdtemp(prefix="spanscope-g-")
    sg.run_call_rollups(file_stream(spark, src, max_files=1), f"{work}/r", f"{work}/cp")
    add(order, src, 1, CHUNKS)
    sg.run_call_rollups(file_stream(spark, src, max_files=1), f"{work}/r", f"{work}/cp")
    got = sg.graph_from_rollups(spark, f"{work}/r")
    want = all_tenants.communication_graph_all(whole(spark, chunk_dir))
    assert rows_of_spark(got) == rows_of_spark(want)
    got_fc = sg.function_calls_from_rollups(spark, f"{work}/r")
    want_fc = all_tenants.function_calls_all(whole(spark, chunk_dir))
    assert rows_of_spark(got_fc) == rows_of_spark(want_fc)


def test_calls_keep_no_spans_in_streaming_state(spark, tmp_path):
    raw_spans(spark, [("L", "p", "", "A", "e", "f", 5, 9, None), ("L", "c", "p", "B", "e", "g", 6, 1, None)]).write.parquet(f"{tmp_path}/spans")
    sg.run_call_rollups(file_stream(spark, f"{tmp_path}/spans", max_files=1), f"{tmp_path}/r", f"{tmp_path}/cp")
    assert [(r.source_id, r.target_id, r.request_count) for r in sg.graph_from_rollups(spark, f"{tmp_path}/r").collect()] == [("A", "B", 1)]
    assert not os.path.exists(f"{tmp_path}/cp/state")


def test_watermarked_timeline_drops_only_late_spans(spark, chunk_dir):
    src = feed(chunk_dir, CHUNKS)
    work = tempfile.mkdtemp(prefix="spanscope-wm-")
    got = sj.run_watermarked_timeline(file_stream(spark, src, max_files=1), f"{work}/changes", f"{work}/cp")
    full = {(r[0], r[1], r[2]): r[3] for r in rows_of_spark(all_tenants.span_timeline_all(whole(spark, chunk_dir)))}
    for land, commit, epoch, count in rows_of_spark(got):
        # A watermark can only lose spans, never invent them.
        assert 0 < count <= full[(land, commit, epoch)]
    assert sum(r[3] for r in rows_of_spark(got)) > 0.9 * sum(full.values())


def test_clock_far_ahead_makes_no_other_span_late(spark):
    work = tempfile.mkdtemp(prefix="spanscope-ahead-")
    second, year = 10**9, 365 * 86400
    for minute, ahead in enumerate([year, 0, 0]):
        rows = raw_spans(spark, [("L", f"s{minute}{k}", "", "A", "e", "f", (minute * 60 + k + ahead * (k == 0)) * second, 1, None) for k in range(3)])
        rows = rows.withColumn("ingested_at", F.timestamp_seconds(F.lit(minute * 60 + 5)))
        rows.coalesce(1).write.mode("append").parquet(f"{work}/spans")
    got = sj.run_watermarked_timeline(file_stream(spark, f"{work}/spans", max_files=1), f"{work}/changes", f"{work}/cp")
    assert {r.epoch_ns // second: r.span_count for r in got.collect()} == {0: 2, 60: 3, 120: 3, year: 1}


def test_ingest_lag_counts_every_row_in_any_order(spark, chunk_dir, data_dir):
    from spanscope.plans.reference_sql import reference_sql
    from tests.oracle import duck, rows_of_sql

    # Newest files first: arrival order is reversed across micro-batches.
    order = list(reversed(chunk_dir))
    src = feed(order, CHUNKS)
    work = tempfile.mkdtemp(prefix="spanscope-lag-")
    got = sj.run_changelog(
        sj.ingest_lag_query(file_stream(spark, src, max_files=1)),
        f"{work}/changes", f"{work}/cp", sj.LAG_SCHEMA, ["landscape_token", "hour_start"],
    )
    want = rows_of_sql(duck(os.path.join(data_dir, "sf0.01")), reference_sql("ingest_lag"))
    assert rows_of_spark(got) == want


def test_replayed_rollup_batch_counts_once(spark, hand_spans):
    from spanscope.operators.calls import span_calls

    work = tempfile.mkdtemp(prefix="spanscope-rb-")
    write = sg.rollup_writer(f"{work}/r")
    calls = span_calls(hand_spans)
    write(calls, 0)
    write(calls, 0)  # the same micro-batch again, as after a failure before its commit
    got = sg.graph_from_rollups(spark, f"{work}/r")
    assert rows_of_spark(got) == rows_of_spark(all_tenants.communication_graph_all(hand_spans))


def minutes_of_edges(spans):
    minute = (F.floor(F.col("start_ns") / sg.MINUTE_NS) * sg.MINUTE_NS).alias("window_start_ns")
    return span_calls(spans).groupBy(*sg.EDGE, minute).agg(F.count(F.lit(1)).alias("call_count"), F.sum("duration_ns").alias("execution_time"))


@pytest.mark.parametrize("read, whole_table", [
    (sg.graph_windows_from_rollups, all_tenants.communication_graph_windows),
    (sg.edge_window_counts_from_rollups, minutes_of_edges),
    (sg.function_calls_from_rollups, all_tenants.function_calls_all),
])
def test_result_follows_from_calls_made_once(spark, hand_spans, tmp_path, read, whole_table):
    made = spark.sparkContext.accumulator(0)
    calls = span_calls(hand_spans)

    def counted(rows):
        for row in rows:
            made.add(1)
            yield row

    batch = spark.createDataFrame(calls.rdd.mapPartitions(counted), calls.schema)
    sg.rollup_writer(f"{tmp_path}/r")(batch, 0)
    assert made.value == calls.count()
    want = whole_table(hand_spans)
    assert rows_of_spark(read(spark, f"{tmp_path}/r").select(want.columns)) == rows_of_spark(want)


def test_partials_hold_only_the_details_asked_for(spark, tmp_path):
    calls = [("L", f"c{k}", "p", "B", "e", "g", k * sg.MINUTE_NS, 2, None) for k in range(5)]
    raw_spans(spark, [("L", "p", "", "A", "e", "f", 5, 9, None), *calls]).write.parquet(f"{tmp_path}/spans")
    sg.run_call_rollups(file_stream(spark, f"{tmp_path}/spans"), f"{tmp_path}/r", f"{tmp_path}/cp", ["entity_id", "func_name"])
    assert spark.read.parquet(f"{tmp_path}/r/calls").count() == 1
    assert [(r.name, r.call_count, r.execution_time) for r in sg.function_calls_from_rollups(spark, f"{tmp_path}/r").collect()] == [("g", 5, 10)]


def test_windows_of_one_micro_batch_are_not_summed_up_again(spark, hand_spans, tmp_path, capsys):
    write = sg.rollup_writer(f"{tmp_path}/r", ["minute_ns"])
    write(span_calls(hand_spans), 0)
    once = sg.edge_window_counts_from_rollups(spark, f"{tmp_path}/r")
    want = minutes_of_edges(hand_spans)
    assert rows_of_spark(once.select(want.columns)) == rows_of_spark(want)
    once.explain()
    assert "sum(n" not in capsys.readouterr().out
    write(span_calls(hand_spans), 1)
    twice = sg.edge_window_counts_from_rollups(spark, f"{tmp_path}/r")
    doubled = want.withColumn("call_count", F.col("call_count") * 2).withColumn("execution_time", F.col("execution_time") * 2)
    assert rows_of_spark(twice.select(want.columns)) == rows_of_spark(doubled)


def test_timeline_emits_only_changed_buckets(spark, chunk_dir):
    from pyspark.sql import functions as F

    from spanscope.streaming.common import read_attempts

    src = feed(chunk_dir, 2)
    work = tempfile.mkdtemp(prefix="spanscope-upd-")
    sj.run_changelog(
        sj.span_timeline_query(file_stream(spark, src, max_files=1)),
        f"{work}/changes", f"{work}/cp", sj.TIMELINE_SCHEMA, ["landscape", "commit_hash", "epoch_ns"],
    )
    log = read_attempts(spark, f"{work}/changes", sj.TIMELINE_SCHEMA)
    for batch, path in enumerate(chunk_dir[:2]):
        emitted = {tuple(r) for r in log.where(F.col("micro_batch") == batch).select(
            "landscape", "commit_hash", "epoch_ns").collect()}
        touched = {tuple(r) for r in all_tenants.span_timeline_all(whole(spark, [path])).select(
            "landscape", "commit_hash", "epoch_ns").collect()}
        assert emitted == touched


def test_half_written_attempts_are_never_read(spark, tmp_path):
    from spanscope.streaming.common import read_attempts, write_attempt

    path = str(tmp_path / "log")
    for unfinished in ("a0", "az"):  # sorts before and after any complete attempt
        spark.range(3).write.parquet(f"{path}/micro_batch=0/attempt={unfinished}")
    write_attempt(spark.range(10), path, 0)
    write_attempt(spark.range(10, 15), path, 1)
    write_attempt(spark.range(10, 15), path, 1)
    assert sorted(r.id for r in read_attempts(spark, path).collect()) == list(range(15))


def test_ingestion_keeps_no_rows_in_memory(spark, tmp_path, monkeypatch):
    kept, batch = [], raw_spans(spark, HAND_ROWS)
    monkeypatch.setattr(type(batch), "persist", lambda df, *level: kept.append(df) or df)
    table = f"unkept_{uuid.uuid4().hex}"
    sj._ingest_batch(table, str(tmp_path / "quarantine"), "unkept")(batch, 0)
    assert not kept and spark.table(table).count() == len(HAND_ROWS)
