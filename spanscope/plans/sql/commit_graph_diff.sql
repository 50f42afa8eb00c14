-- Directed edges added or removed between consecutive commits of each tenant.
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
firsts AS (SELECT landscape, commit_hash, min(start_ns) AS f FROM spans WHERE commit_hash <> '' GROUP BY 1, 2),
pairs AS (
  SELECT landscape, commit_hash AS from_commit,
         lead(commit_hash) OVER (PARTITION BY landscape ORDER BY f, commit_hash) AS to_commit
  FROM firsts
),
e AS (SELECT DISTINCT landscape, commit_hash, source_id, target_id FROM calls WHERE commit_hash <> ''),
old AS (SELECT p.landscape, p.from_commit, p.to_commit, e.source_id, e.target_id FROM pairs p JOIN e ON e.landscape = p.landscape AND e.commit_hash = p.from_commit WHERE p.to_commit IS NOT NULL),
new AS (SELECT p.landscape, p.from_commit, p.to_commit, e.source_id, e.target_id FROM pairs p JOIN e ON e.landscape = p.landscape AND e.commit_hash = p.to_commit WHERE p.to_commit IS NOT NULL)
SELECT *, 'removed' AS change FROM (SELECT * FROM old EXCEPT SELECT * FROM new)
UNION ALL
SELECT *, 'added' AS change FROM (SELECT * FROM new EXCEPT SELECT * FROM old)
