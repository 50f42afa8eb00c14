-- Spans and time spent per object and minute, per tenant and commit.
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
SELECT landscape, commit_hash, object_id,
       start_ns - (((start_ns % 60000000000) + 60000000000) % 60000000000) AS epoch_ns,
       count(*) AS span_count, CAST(sum(duration_ns) AS BIGINT) AS execution_time
FROM spans GROUP BY 1, 2, 3, 4
