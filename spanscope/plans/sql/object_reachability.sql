-- Objects reachable through chains of calls, with the fewest hops, per tenant and commit.
WITH RECURSIVE spans AS (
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
e AS (SELECT DISTINCT landscape, commit_hash, source_id, target_id FROM calls),
reach(landscape, commit_hash, source_id, target_id, hops) AS (
  SELECT landscape, commit_hash, source_id, target_id, 1 FROM e
  UNION
  SELECT r.landscape, r.commit_hash, r.source_id, e.target_id, r.hops + 1
  FROM reach r JOIN e ON e.landscape = r.landscape AND e.commit_hash = r.commit_hash AND e.source_id = r.target_id
  WHERE r.hops < 64
)
SELECT landscape, commit_hash, source_id, target_id, CAST(min(hops) AS INTEGER) AS hops
FROM reach GROUP BY 1, 2, 3, 4
