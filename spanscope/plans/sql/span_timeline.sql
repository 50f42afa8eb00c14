-- Span count per 10 s bucket of tenant '007' without a commit, default cursor.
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
SELECT start_ns - (((start_ns % 10000000000) + 10000000000) % 10000000000) AS epoch_ns,
       count(*) AS span_count
FROM spans
WHERE landscape = '007' AND commit_hash = ''
  AND (start_ns >= 0 + 10000000000 OR start_ns < 0)
GROUP BY 1 ORDER BY 1
