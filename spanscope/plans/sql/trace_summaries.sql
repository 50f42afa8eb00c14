-- One row per tenant and trace.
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
)
SELECT landscape, trace_id, count(*) AS span_count, min(start_ns) AS first_start_ns,
       max(start_ns + duration_ns) AS last_end_ns,
       max(start_ns + duration_ns) - min(start_ns) AS wall_ns,
       count(DISTINCT service_name) AS service_count,
       CAST(sum(CASE WHEN status_code = 'STATUS_CODE_ERROR' THEN 1 ELSE 0 END) AS BIGINT) AS error_count
FROM spans GROUP BY 1, 2
