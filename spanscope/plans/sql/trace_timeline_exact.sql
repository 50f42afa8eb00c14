-- Spans and distinct traces per tenant and hour (exact; the job estimates the trace count).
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
SELECT landscape, start_ns - (((start_ns % 3600000000000) + 3600000000000) % 3600000000000) AS epoch_ns,
       count(*) AS span_count, count(DISTINCT trace_id) AS trace_estimate
FROM spans GROUP BY 1, 2
