"""Ready-to-run jobs: each takes a session and the folder holding the input
tables (``trace_spans``, ``export_batches``, ``api_requests``,
``landscapes`` as Parquet) and returns the job's result as a DataFrame.

Single-tenant jobs default to the tenant ``007`` with no commit; the
function-detail jobs pick the busiest edge between two different objects of
that tenant. Jobs that store data write into fresh tables or folders under
the session's shared scratch space (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spanscope.plans import all_tenants, clocks, failures, graphs, health, inventory, latency, layers, replay, reports, revisions, routes, service, sessions, shifts, trees
from spanscope.sources import archive, export, export_batches, restore, tables
from spanscope.sources.requests import DELETE, parse_api_requests
from spanscope.sources.spans import canonical, normalize_spans, read_table
from spanscope.session import fresh_path, scratch_root
from spanscope.operators.calls import span_calls
from spanscope.schema import EXPORT_BATCH_SCHEMA
from spanscope.streaming import graph as sg
from spanscope.streaming import jobs as sj
from spanscope.streaming import sampling
from spanscope.streaming.common import file_stream, run_until_drained

DEFAULT_TENANT = "007"

log = logging.getLogger(__name__)


def _spans(spark: SparkSession, base: str, keep=()) -> DataFrame:
    return normalize_spans(read_table(spark, base, "trace_spans"), keep=keep, with_attributes=False)


def _raw(spark: SparkSession, base: str, name: str = "trace_spans") -> DataFrame:
    return read_table(spark, base, name)


def busiest_edge(spans: DataFrame, landscape: str, commit: str = "") -> tuple[str, str] | None:
    """The (source, target) of two different objects with the most calls; ties bytewise smallest."""
    tenant = spans.where((F.col("landscape") == landscape))
    calls = span_calls(tenant, tenant.where(F.col("commit_hash") == commit))
    top = (
        calls.where(F.col("source_id") != F.col("target_id"))
        .groupBy("source_id", "target_id").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), "source_id", "target_id")
        .first()
    )
    return None if top is None else (top.source_id, top.target_id)


# --- the service's questions for one tenant ---------------------------------


def span_timeline(spark, base, landscape=DEFAULT_TENANT, commit=""):
    """Span count per 10 s bucket of one tenant and commit, default polling cursor, ascending."""
    return service.span_timeline(_spans(spark, base), landscape, commit=commit)


def communication_graph(spark, base, landscape=DEFAULT_TENANT, commit=""):
    """Merged communication graph of one tenant and commit over all times."""
    return service.communication_graph(_spans(spark, base), landscape, commit=commit)


def communication_summary(spark, base, landscape=DEFAULT_TENANT, commit=""):
    """Edge count, time envelope and metric ranges of one tenant's merged graph."""
    return service.communication_summary(communication_graph(spark, base, landscape, commit))


def function_calls(spark, base, landscape=DEFAULT_TENANT, commit=""):
    """Functions behind the tenant's busiest edge between two different objects."""
    spans = _spans(spark, base)
    edge = busiest_edge(spans, landscape, commit)
    if edge is None:
        return spark.createDataFrame(
            [], "id string, name string, is_forward boolean, call_count bigint, execution_time bigint"
        )
    return service.function_calls(spans, landscape, edge[0], edge[1], commit=commit)


def timeline_json(spark, base, landscape=DEFAULT_TENANT, commit=""):
    """The single-tenant timeline as the service's JSON array."""
    return export.timeline_json(span_timeline(spark, base, landscape, commit))


def summary_json(spark, base, landscape=DEFAULT_TENANT, commit=""):
    """The single-tenant graph and summary as the service's nested JSON document."""
    return export.summary_json(communication_graph(spark, base, landscape, commit))


def function_calls_json(spark, base, landscape=DEFAULT_TENANT, commit=""):
    """The busiest edge's function breakdown as the service's JSON array."""
    return export.function_calls_json(function_calls(spark, base, landscape, commit))


# --- whole-table forms ------------------------------------------------------


def span_timeline_all(spark, base):
    """Span count per 10 s bucket for every tenant and commit."""
    return all_tenants.span_timeline_all(_spans(spark, base))


def multi_resolution_timeline(spark, base):
    """Timelines of every tenant and commit at 1 s, 10 s, 1 min and 1 h."""
    return all_tenants.multi_resolution_timeline(_spans(spark, base))


def object_timeline(spark, base):
    """Spans started and time spent per object and minute, per tenant and commit."""
    return all_tenants.object_timeline(_spans(spark, base))


def span_calls_all(spark, base):
    """Every parent-child call of the table, the input of all graph jobs."""
    return span_calls(_spans(spark, base))


def directed_edges(spark, base):
    """Unmerged directed call edges per tenant and child commit."""
    return all_tenants.directed_edges_all(_spans(spark, base))


def communication_graph_all(spark, base):
    """Merged communication graph of every tenant and commit."""
    return all_tenants.communication_graph_all(_spans(spark, base))


def approx_distinct_functions(spark, base):
    """Merged graph of every tenant and commit with estimated distinct function counts."""
    return all_tenants.communication_graph_all(_spans(spark, base), approx_functions=0.01)


def communication_graph_windows(spark, base):
    """Merged graph of every tenant and commit per one-hour window."""
    return all_tenants.communication_graph_windows(_spans(spark, base))


def function_calls_all(spark, base):
    """Per-function breakdown of every merged edge of every tenant and commit."""
    return all_tenants.function_calls_all(_spans(spark, base))


def summary_flat_all(spark, base):
    """Graph summary of every tenant and commit as flat rows."""
    return all_tenants.summary_flat_all(communication_graph_all(spark, base))


def top_edges(spark, base):
    """The ten busiest merged edges of every tenant and commit."""
    return all_tenants.top_edges(communication_graph_all(spark, base))


def object_degrees(spark, base):
    """Fan-in and fan-out of every object per tenant and commit."""
    return all_tenants.object_degrees(directed_edges(spark, base))


def export_summaries_all(spark, base, path: str | None = None):
    """Write every tenant's and commit's graph summary document, then read the folder back."""
    path = path or fresh_path(spark, "summaries")
    graph = communication_graph_all(spark, base)
    docs = export.summary_json(graph, ["landscape", "commit_hash"])
    export.write_documents(docs, path)
    return export.read_documents(spark, path)


def export_timelines_all(spark, base, path: str | None = None):
    """Write every tenant's and commit's timeline document, then read the folder back."""
    path = path or fresh_path(spark, "timelines")
    docs = export.timeline_json(span_timeline_all(spark, base), ["landscape", "commit_hash"])
    export.write_documents(docs, path)
    return export.read_documents(spark, path)


# --- inventories and quality ------------------------------------------------


def landscape_overview(spark, base):
    """One overview row per tenant: volume, traces, commits, objects, roots, time range, alias."""
    return inventory.landscape_overview(_spans(spark, base, keep=("trace_id",)), _raw(spark, base, "landscapes"))


def commit_inventory(spark, base):
    """Every revision per tenant with its span volume and active range."""
    return inventory.commit_inventory(_spans(spark, base))


def entry_points(spark, base):
    """Root spans grouped by object and function per tenant and commit."""
    return inventory.entry_points(_spans(spark, base))


def function_hotspots(spark, base):
    """The ten functions of each tenant with the most execution time."""
    return inventory.function_hotspots(_spans(spark, base))


def duration_histogram(spark, base):
    """Span durations per object in power-of-two buckets."""
    return inventory.duration_histogram(_spans(spark, base))


def trace_summaries(spark, base):
    """One searchable row per trace: extent, size, services, errors."""
    return inventory.trace_summaries(_spans(spark, base, keep=("trace_id", "service_name", "status_code")))


def attribute_key_profile(spark, base):
    """Per tenant and attribute key: presence, distinct and empty values, longest value."""
    return inventory.attribute_key_profile(_raw(spark, base))


def unknown_tenants(spark, base):
    """Tokens in spans or requests that the tenant registry lacks."""
    return inventory.unknown_tenants(
        _raw(spark, base), _raw(spark, base, "api_requests"), _raw(spark, base, "landscapes")
    )


def cross_tenant_span_reuse(spark, base):
    """Span ids stored under more than one tenant."""
    return inventory.cross_tenant_span_reuse(_raw(spark, base))


def span_health(spark, base):
    """Per-tenant data quality: rows, empty ids, repeats, roots, orphans."""
    return inventory.span_health(_raw(spark, base))


def edge_error_rates(spark, base):
    """Calls, failed calls and failure share per directed edge."""
    return health.edge_error_rates(_spans(spark, base, keep=("status_code",)))


def edge_traffic_shifts(spark, base):
    """Periods in which each call edge carried a steady part of its tenant's calls."""
    return shifts.edge_traffic_shifts(_spans(spark, base))


def fill_missing_commits(spark, base):
    """The commit of every span, taken from its callers or its service where it has none."""
    spans = _spans(spark, base, keep=("ingested_at", "service_name"))
    return revisions.fill_missing_commits(spans.fillna("", ["service_name"]))


def route_footprint(spark, base):
    """Functions behind every HTTP route: how many requests reach them, and their own time."""
    return routes.route_footprint(normalize_spans(_raw(spark, base), keep=("ingested_at",)))


def error_origins(spark, base):
    """Per function, how many failures began there and how far they spread up the call chain."""
    spans = _spans(spark, base, keep=("ingested_at", "status_code"))
    return failures.error_origins(spans.fillna("", ["status_code"]))


def service_graph(spark, base):
    """Merged communication graph between services."""
    return health.service_graph(_spans(spark, base, keep=("service_name",)))


# --- latency ----------------------------------------------------------------


def edge_latency_percentiles(spark, base):
    """Exact p50/p90/p99 callee duration per directed edge."""
    return latency.edge_latency_percentiles(_spans(spark, base))


def commit_latency_shift(spark, base):
    """Change of each edge's median and p99 callee duration between consecutive commits."""
    return latency.commit_latency_shift(_spans(spark, base))


def approx_edge_latency_percentiles(spark, base):
    """Sketch-based p50/p90/p99 callee duration per directed edge."""
    return latency.approx_edge_latency_percentiles(_spans(spark, base))


def function_latency_percentiles(spark, base):
    """Exact p50/p95/p99 and maximum duration per tenant function."""
    return latency.function_latency_percentiles(_spans(spark, base))


def slow_spans(spark, base):
    """Spans at or above their function's p99 duration."""
    return latency.slow_spans(_spans(spark, base, keep=("trace_id",)))


def heavy_hitter_functions(spark, base):
    """Entities receiving at least 1% of their tenant's spans."""
    return latency.heavy_hitter_functions(_spans(spark, base))


def approx_trace_timeline(spark, base):
    """Spans and estimated distinct traces per tenant and hour."""
    return latency.approx_trace_timeline(_spans(spark, base, keep=("trace_id",)))


# --- call trees and graphs --------------------------------------------------


def dedupe_spans(spark, base):
    """One row per tenant and span id: the earliest stored copy and its copy count."""
    return trees.dedupe_spans(_spans(spark, base, keep=("ingested_at",)))


def span_depth(spark, base):
    """Depth and chain top of every span, following parent links in the tenant."""
    return trees.span_depth(_spans(spark, base, keep=("ingested_at",)))


def trace_tree_stats(spark, base):
    """Shape of every trace: spans, roots, orphans, deepest nesting, extent."""
    return trees.trace_tree_stats(_spans(spark, base, keep=("ingested_at", "trace_id")))


def self_time(spark, base):
    """Exclusive time of every span: duration minus its direct children's."""
    return trees.self_time(_spans(spark, base, keep=("ingested_at",)))


def critical_path(spark, base):
    """Per trace, the chain of last-ending children from each root, with each span's share."""
    return trees.critical_path(_spans(spark, base, keep=("ingested_at", "trace_id")))


def object_reachability(spark, base):
    """Objects reachable through chains of calls, with the fewest hops."""
    return graphs.object_reachability(directed_edges(spark, base))


def object_components(spark, base):
    """Connected parts of each tenant's and commit's call graph."""
    return graphs.object_components(directed_edges(spark, base))


def architecture_layers(spark, base):
    """Objects that call each other in circles, and the layers in which all others stack up."""
    return layers.architecture_layers(directed_edges(spark, base))


def align_host_clocks(spark, base, hosts_path: str | None = None):
    """Start times of all spans with the hosts' clock differences taken out.

    The hosts and their offsets are also written to ``hosts_path``.
    """
    hosts_path = hosts_path or fresh_path(spark, "host-clocks")
    spans = clocks.with_host(normalize_spans(_raw(spark, base)))
    clocks.clock_offsets(clocks.host_gaps(spans)).write.parquet(hosts_path)
    return clocks.align_spans(spans, spark.read.parquet(hosts_path))


def commit_graph_diff(spark, base):
    """Directed edges added or removed between consecutive commits."""
    return graphs.commit_graph_diff(_spans(spark, base))


def activity_sessions(spark, base):
    """Sessions of span activity per tenant, split at gaps over five minutes."""
    return sessions.activity_sessions(_spans(spark, base))


# --- requests ---------------------------------------------------------------


def parse_requests(spark, base):
    """Decoded, defaulted and validated parameters of every logged request."""
    return parse_api_requests(_raw(spark, base, "api_requests"))


def answer_timeline_requests(spark, base):
    """The timeline answer of every valid logged timeline request."""
    return replay.answer_timeline_requests(parse_requests(spark, base), _spans(spark, base))


def answer_communication_requests(spark, base):
    """The merged graph answer of every valid logged graph request."""
    return replay.answer_communication_requests(parse_requests(spark, base), _spans(spark, base))


def answer_function_requests(spark, base):
    """The function breakdown answer of every valid logged function-detail request."""
    return replay.answer_function_requests(parse_requests(spark, base), _spans(spark, base))


# --- reports ----------------------------------------------------------------

DAY_NS = 86_400 * 10**9
INCIDENT_NS = 1_791_417_600 * 10**9  # 2026-10-08


def request_service_levels(spark, base):
    """Requests, errors and latency of the query service per route and tenant."""
    return reports.request_service_levels(_raw(spark, base, "api_requests"), _raw(spark, base, "api_responses"))


def compare_time_ranges(spark, base, before=(INCIDENT_NS - 7 * DAY_NS, INCIDENT_NS), after=(INCIDENT_NS, INCIDENT_NS + 7 * DAY_NS)):
    """Calls per edge and function in two weeks side by side."""
    return reports.compare_time_ranges(_spans(spark, base), before, after)


def package_coupling(spark, base):
    """Calls inside and across the border of every package."""
    return reports.package_coupling(all_tenants.directed_edges_all(_spans(spark, base)))


def call_path_profile(spark, base):
    """Number and duration of every chain of functions, ready for a flame graph."""
    scratch_root(spark)
    return reports.call_path_profile(_spans(spark, base, keep=("ingested_at",)))


def trace_scenarios(spark, base):
    """Traces grouped by the calls they make."""
    scratch_root(spark)
    return reports.trace_scenarios(_spans(spark, base, keep=("ingested_at", "trace_id")))


# --- storage ----------------------------------------------------------------


def _fresh_table(spark: SparkSession) -> str:
    return f"spans_{uuid.uuid4().hex[:12]}"


def normalize(spark, base):
    """Raw span rows in the canonical span schema."""
    return normalize_spans(_raw(spark, base))


def load_spans(spark, base, table: str | None = None):
    """Load the raw spans into a fresh span table and read it back."""
    table = table or _fresh_table(spark)
    stored, _ = tables.load_spans(_raw(spark, base), table, quarantine_path=fresh_path(spark, "quarantine"))
    return stored


def delete_landscape(spark, base, landscape=DEFAULT_TENANT, table: str | None = None):
    """Load the spans, delete one tenant, and read back what remains."""
    table = table or _fresh_table(spark)
    tables.load_spans(_raw(spark, base), table)
    tables.delete_landscape(spark, table, landscape)
    return canonical(tables.read_spans(spark, table))


def process_deletion_requests(spark, base, table: str | None = None):
    """Load the spans, then apply every logged tenant deletion request.

    Requests with an empty token are rejected and delete nothing. Only the
    requested tenants that have spans reach the driver, one catalog operation each.
    """
    table = table or _fresh_table(spark)
    tables.load_spans(_raw(spark, base), table)
    reqs = _raw(spark, base, "api_requests").where(
        (F.col("method") == "DELETE") & (F.col("route") == DELETE)
    )
    rejected = reqs.where(F.col("landscape_token") == "").select("request_id", "requested_at", "client_id")
    rejected_path = fresh_path(spark, "rejected-deletions")
    rejected.write.parquet(rejected_path)
    log.info("deletion requests without a tenant were rejected; listed in %s", rejected_path)
    stored = tables.read_spans(spark, table).select(F.col("landscape").alias("landscape_token")).distinct()
    tokens = [r[0] for r in stored.join(reqs.select("landscape_token"), "landscape_token", "left_semi").where("landscape_token <> ''").collect()]
    for t in tokens:
        tables.delete_landscape(spark, table, t)
    return canonical(tables.read_spans(spark, table))


def compact_span_table(spark, base, table: str | None = None):
    """Load the spans, compact the table's files, and read it back."""
    table = table or _fresh_table(spark)
    tables.load_spans(_raw(spark, base), table)
    return canonical(tables.compact_span_table(spark, table))


def ingest_export_batches(spark, base, table: str | None = None):
    """Parse the export batches into a fresh span table; returns the accepted spans."""
    table = table or _fresh_table(spark)
    return export_batches.ingest_export_batches(
        _raw(spark, base, "export_batches"), table, "export", fresh_path(spark, "export-quarantine")
    )

PROMOTED = {"host_name": "host.name", "http_route": "http.route", "code_namespace": "code.namespace"}


def promote_attributes(spark, base, columns: dict[str, str] | None = None, table: str | None = None):
    """Load the spans, then give some of their attributes (column: key) columns of their own."""
    table = table or _fresh_table(spark)
    tables.load_spans(_raw(spark, base), table)
    return tables.promote_attributes(spark, table, PROMOTED if columns is None else columns)


def restore_span_store(spark, base, table: str | None = None):
    """Rebuild the span table from collected spans, export batches and tenant deletions."""
    return restore.restore_spans(
        _raw(spark, base), _raw(spark, base, "export_batches"), _raw(spark, base, "api_requests"),
        table or _fresh_table(spark), fresh_path(spark, "restore-quarantine"),
    )


def export_trace_archive(spark, base, path: str | None = None):
    """Write every trace as an export request, one folder per tenant, then read the archive back."""
    path = path or fresh_path(spark, "trace-archive")
    archive.write_archive(archive.trace_requests(_raw(spark, base)), path)
    return archive.read_archive(spark, path)


# --- streaming --------------------------------------------------------------


def _span_stream(spark, base):
    return file_stream(spark, f"{base.rstrip('/')}/trace_spans.parquet*")


def stream_ingest_spans(spark, base, table: str | None = None):
    """Stream the raw span file(s) into a fresh stored table and read it back."""
    table = table or _fresh_table(spark)
    root = fresh_path(spark, "stream-ingest")
    stored = sj.run_stream_ingest_spans(
        _span_stream(spark, base), table, f"{root}/checkpoint", f"{root}/quarantine"
    )
    return stored


def stream_ingest_export_batches(spark, base, table: str | None = None):
    """Export batches streamed into a fresh span table, once per batch id."""
    table = table or _fresh_table(spark)
    root = fresh_path(spark, "stream-export")
    stream = file_stream(spark, f"{base.rstrip('/')}/export_batches.parquet*", EXPORT_BATCH_SCHEMA)
    return sj.run_stream_ingest_export_batches(
        stream, table, f"{root}/accepted", f"{root}/checkpoint", f"{root}/quarantine"
    )


def stream_span_timeline(spark, base):
    """Timeline of every tenant and commit kept current from the span stream."""
    root = fresh_path(spark, "stream-timeline")
    return sj.run_changelog(
        sj.span_timeline_query(_span_stream(spark, base)), f"{root}/changes", f"{root}/checkpoint",
        sj.TIMELINE_SCHEMA, ["landscape", "commit_hash", "epoch_ns"],
    )


def stream_span_timeline_watermarked(spark, base):
    """Timeline from the span stream with an event-time watermark bounding state."""
    root = fresh_path(spark, "stream-timeline-wm")
    return sj.run_watermarked_timeline(_span_stream(spark, base), f"{root}/changes", f"{root}/checkpoint")


def stream_activity_sessions(spark, base):
    """Activity sessions kept current from the span stream (bucket state), read as sessions."""
    root = fresh_path(spark, "stream-sessions")
    buckets = sj.run_changelog(
        sj.activity_buckets_query(_span_stream(spark, base)), f"{root}/changes", f"{root}/checkpoint",
        sj.ACTIVITY_BUCKET_SCHEMA, ["landscape", "b"],
    )
    return sessions.sessions_from_buckets(buckets)


def late_spans(spark, base):
    """Rows stored more than ten minutes after their span ended, from the span stream."""
    root = fresh_path(spark, "late-spans")
    run_until_drained(
        sj.late_spans_query(_span_stream(spark, base)).writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/checkpoint").option("path", f"{root}/rows")
    )
    return spark.read.parquet(f"{root}/rows")


def ingest_lag(spark, base):
    """Rows, late rows and worst lag per tenant and arrival hour, from the span stream."""
    root = fresh_path(spark, "ingest-lag")
    return sj.run_changelog(
        sj.ingest_lag_query(_span_stream(spark, base)), f"{root}/changes", f"{root}/checkpoint",
        sj.LAG_SCHEMA, ["landscape_token", "hour_start"],
    )


def stream_tail_sampling(spark, base):
    """Rows of failed and slow traces and of about a tenth of the rest, from the span stream."""
    root = fresh_path(spark, "tail-sampling")
    columns = ["landscape_token", "trace_id", "span_id", "parent_span_id", "start_ns", "duration_ns", "status_code", "ingested_at"]
    return sampling.run_tail_sampling(_span_stream(spark, base).select(columns), f"{root}/spans", f"{root}/checkpoint")


def stream_dedupe_spans(spark, base):
    """First arrival of each tenant and span id, from the span stream."""
    root = fresh_path(spark, "stream-dedupe")
    return sj.run_changelog(
        sj.dedupe_spans_query(_span_stream(spark, base)), f"{root}/changes", f"{root}/checkpoint",
        sj.DEDUPE_SCHEMA, ["landscape", "span_id"],
    )


def _call_rollups(spark, base, *details: str) -> str:
    root = fresh_path(spark, "stream-calls")
    sg.run_call_rollups(_span_stream(spark, base), f"{root}/rollups", f"{root}/checkpoint", details)
    return f"{root}/rollups"


def stream_communication_graph(spark, base):
    """Merged graph of every tenant and commit kept current from the span stream."""
    return sg.graph_from_rollups(spark, _call_rollups(spark, base, "func_name"))


def stream_function_calls(spark, base):
    """Per-function breakdown of every merged edge kept current from the span stream."""
    return sg.function_calls_from_rollups(spark, _call_rollups(spark, base, "entity_id", "func_name"))


def stream_communication_graph_windows(spark, base):
    """Merged graph of every tenant and commit per hour, kept current from the span stream."""
    return sg.graph_windows_from_rollups(spark, _call_rollups(spark, base, "func_name", "minute_ns"))


def stream_edge_window_counts(spark, base):
    """Calls per directed edge and one-minute window, from the span stream."""
    return sg.edge_window_counts_from_rollups(spark, _call_rollups(spark, base, "minute_ns"))
