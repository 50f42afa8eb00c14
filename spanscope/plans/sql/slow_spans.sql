-- Spans at or above their function's exact p99 duration.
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
),
p AS (
  SELECT landscape, entity_id, func_name,
         max(CASE WHEN r = greatest(1, ceil(n * 0.99::DECIMAL(4,3))) THEN duration_ns END) AS p99_ns
  FROM ranked GROUP BY 1, 2, 3
)
SELECT s.landscape, s.span_id, s.trace_id, s.entity_id, s.func_name, s.start_ns, s.duration_ns, p.p99_ns
FROM spans s JOIN p USING (landscape, entity_id, func_name)
WHERE s.duration_ns >= p.p99_ns
