-- Change of each directed edge's exact median and p99 callee duration between consecutive commits.
WITH spans AS (
  SELECT landscape_token AS landscape, coalesce(span_id, '') AS span_id,
         coalesce(parent_span_id, '') AS parent_span_id, coalesce(object_id, '') AS object_id,
         start_ns, duration_ns, coalesce(attributes['vcs.ref.head.revision'], '') AS commit_hash
  FROM trace_spans WHERE coalesce(span_id, '') <> ''
),
calls AS (
  SELECT c.landscape, c.commit_hash, p.object_id AS source_id, c.object_id AS target_id, c.duration_ns
  FROM spans c JOIN spans p ON c.landscape = p.landscape AND c.parent_span_id = p.span_id
  WHERE c.commit_hash <> ''
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY landscape, commit_hash, source_id, target_id ORDER BY duration_ns) AS r,
         count(*) OVER (PARTITION BY landscape, commit_hash, source_id, target_id) AS n
  FROM calls
),
pct AS (
  SELECT landscape, commit_hash, source_id, target_id, max(n) AS calls,
         max(CASE WHEN r = greatest(1, ceil(n * 0.5::DECIMAL(4,3))) THEN duration_ns END) AS p50,
         max(CASE WHEN r = greatest(1, ceil(n * 0.99::DECIMAL(4,3))) THEN duration_ns END) AS p99
  FROM ranked GROUP BY 1, 2, 3, 4
),
firsts AS (SELECT landscape, commit_hash, min(start_ns) AS f FROM spans WHERE commit_hash <> '' GROUP BY 1, 2),
pairs AS (
  SELECT * FROM (
    SELECT landscape, commit_hash AS from_commit,
           lead(commit_hash) OVER (PARTITION BY landscape ORDER BY f, commit_hash) AS to_commit
    FROM firsts
  ) WHERE to_commit IS NOT NULL
)
SELECT p.landscape, p.from_commit, p.to_commit, a.source_id, a.target_id,
       a.calls AS from_calls, b.calls AS to_calls, a.p50 AS from_p50_ns, b.p50 AS to_p50_ns,
       a.p99 AS from_p99_ns, b.p99 AS to_p99_ns, b.p50 - a.p50 AS p50_shift_ns, b.p99 - a.p99 AS p99_shift_ns
FROM pairs p
JOIN pct a ON a.landscape = p.landscape AND a.commit_hash = p.from_commit
JOIN pct b ON b.landscape = p.landscape AND b.commit_hash = p.to_commit
          AND b.source_id = a.source_id AND b.target_id = a.target_id
