-- Exclusive time of every deduplicated span.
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
), nodes AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY landscape, span_id
      ORDER BY ingested_at, start_ns, duration_ns, parent_span_id, object_id, entity_id, func_name, commit_hash, trace_id) AS rn
    FROM spans
  ) WHERE rn = 1
),
kids AS (
  SELECT landscape, parent_span_id AS span_id, count(*) AS n, CAST(sum(duration_ns) AS BIGINT) AS t
  FROM nodes WHERE parent_span_id <> '' GROUP BY 1, 2
)
SELECT n.landscape, n.span_id, n.duration_ns, coalesce(k.n, 0) AS child_count,
       coalesce(k.t, 0) AS child_time_ns, n.duration_ns - coalesce(k.t, 0) AS self_ns
FROM nodes n LEFT JOIN kids k ON k.landscape = n.landscape AND k.span_id = n.span_id
