-- Calls and callee time per directed edge and one-minute window of the child's start.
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
)
SELECT landscape, commit_hash, source_id, target_id,
       start_ns - (((start_ns % 60000000000) + 60000000000) % 60000000000) AS window_start_ns,
       count(*) AS call_count, CAST(sum(duration_ns) AS BIGINT) AS execution_time
FROM calls GROUP BY 1, 2, 3, 4, 5
