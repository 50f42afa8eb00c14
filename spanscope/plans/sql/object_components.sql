-- Connected parts of each tenant's and commit's call graph.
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
e AS (
  SELECT DISTINCT landscape, commit_hash, source_id AS a, target_id AS b FROM calls
  UNION SELECT DISTINCT landscape, commit_hash, target_id, source_id FROM calls
),
reach(landscape, commit_hash, a, b) AS (
  SELECT landscape, commit_hash, a, a FROM e
  UNION
  SELECT r.landscape, r.commit_hash, r.a, e.b FROM reach r
  JOIN e ON e.landscape = r.landscape AND e.commit_hash = r.commit_hash AND e.a = r.b
),
lab AS (SELECT landscape, commit_hash, a AS object_id, min(b) AS component_id FROM reach GROUP BY 1, 2, 3)
SELECT landscape, commit_hash, object_id, component_id,
       count(*) OVER (PARTITION BY landscape, commit_hash, component_id) AS component_size
FROM lab
