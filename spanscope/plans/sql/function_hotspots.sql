-- Ten functions per tenant with the most execution time.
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
per_fn AS (
  SELECT landscape, object_id, entity_id, func_name, count(*) AS call_count,
         CAST(sum(duration_ns) AS BIGINT) AS execution_time
  FROM spans GROUP BY 1, 2, 3, 4
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY landscape ORDER BY execution_time DESC, call_count DESC,
                               object_id, entity_id, func_name) AS rank
  FROM per_fn
)
SELECT landscape, CAST(rank AS INTEGER) AS rank, object_id, entity_id, func_name, call_count, execution_time
FROM ranked WHERE rank <= 10
