-- Functions behind the busiest edge between two different objects of tenant '007'.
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
scoped AS (SELECT * FROM calls WHERE landscape = '007' AND commit_hash = ''),
pair AS (
  SELECT source_id AS s, target_id AS t FROM scoped WHERE source_id <> target_id
  GROUP BY 1, 2 ORDER BY count(*) DESC, s, t LIMIT 1
)
SELECT c.entity_id AS id, c.func_name AS name, c.target_id = pair.t AS is_forward,
       count(*) AS call_count, CAST(sum(c.duration_ns) AS BIGINT) AS execution_time
FROM scoped c, pair
WHERE (c.source_id = pair.s AND c.target_id = pair.t) OR (c.source_id = pair.t AND c.target_id = pair.s)
GROUP BY c.entity_id, c.target_id, c.func_name, pair.t
