-- Spans per object and power-of-two duration bucket.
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
SELECT landscape, object_id,
       CAST(CASE WHEN duration_ns > 0 THEN length(bin(duration_ns)) - 1 ELSE -1 END AS INTEGER) AS log2_bucket,
       count(*) AS span_count
FROM spans GROUP BY 1, 2, 3
