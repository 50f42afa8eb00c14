-- Sessions of span starts per tenant, split at gaps over five minutes.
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
),
ordered AS (
  SELECT landscape, start_ns, lag(start_ns) OVER (PARTITION BY landscape ORDER BY start_ns) AS prev FROM spans
),
marked AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR start_ns - prev > 300000000000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY landscape ORDER BY start_ns ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sess
  FROM ordered
)
SELECT landscape, min(start_ns) AS session_start_ns, max(start_ns) AS session_last_start_ns, count(*) AS span_count
FROM marked GROUP BY landscape, sess
