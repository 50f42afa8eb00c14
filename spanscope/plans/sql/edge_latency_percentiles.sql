-- Exact nearest-rank p50/p90/p99 of callee duration per directed edge.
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
), calls AS (
  SELECT c.landscape, c.commit_hash, c.span_id, c.parent_span_id,
         p.object_id AS source_id, c.object_id AS target_id,
         c.entity_id, c.func_name, c.start_ns, c.duration_ns
  FROM spans c JOIN spans p
    ON c.landscape = p.landscape AND c.parent_span_id = p.span_id
),
ranked AS (
  SELECT landscape, commit_hash, source_id, target_id, duration_ns,
         row_number() OVER (PARTITION BY landscape, commit_hash, source_id, target_id ORDER BY duration_ns) AS r,
         count(*) OVER (PARTITION BY landscape, commit_hash, source_id, target_id) AS n
  FROM calls
)
SELECT landscape, commit_hash, source_id, target_id, max(n) AS call_count,
  max(CASE WHEN r = greatest(1, ceil(n * 0.5::DECIMAL(4,3))) THEN duration_ns END) AS p50_ns,
  max(CASE WHEN r = greatest(1, ceil(n * 0.9::DECIMAL(4,3))) THEN duration_ns END) AS p90_ns,
  max(CASE WHEN r = greatest(1, ceil(n * 0.99::DECIMAL(4,3))) THEN duration_ns END) AS p99_ns
FROM ranked GROUP BY 1, 2, 3, 4
