-- Exact nearest-rank p50/p95/p99 and maximum duration per tenant function.
WITH spans AS (
  SELECT landscape_token AS landscape,
         coalesce(span_id, '') AS span_id,
         coalesce(parent_span_id, '') AS parent_span_id,
         coalesce(object_id, '') AS object_id,
         coalesce(entity_id, '') AS entity_id,
         coalesce(func_name, '') AS func_name,
         start_ns, duration_ns,
         coalesce(attributes['vcs.ref.head.revision'], '') AS commit_hash,
         trace_id, ingested_at, service_name, status_code
  FROM trace_spans
  WHERE coalesce(span_id, '') <> ''
),
ranked AS (
  SELECT landscape, entity_id, func_name, duration_ns,
         row_number() OVER (PARTITION BY landscape, entity_id, func_name ORDER BY duration_ns) AS r,
         count(*) OVER (PARTITION BY landscape, entity_id, func_name) AS n
  FROM spans
)
SELECT landscape, entity_id, func_name, max(n) AS span_count,
  max(CASE WHEN r = greatest(1, ceil(n * 0.5::DECIMAL(4,3))) THEN duration_ns END) AS p50_ns,
  max(CASE WHEN r = greatest(1, ceil(n * 0.95::DECIMAL(4,3))) THEN duration_ns END) AS p95_ns,
  max(CASE WHEN r = greatest(1, ceil(n * 0.99::DECIMAL(4,3))) THEN duration_ns END) AS p99_ns,
  max(duration_ns) AS max_ns
FROM ranked GROUP BY 1, 2, 3
