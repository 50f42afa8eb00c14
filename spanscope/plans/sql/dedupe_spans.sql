-- One row per tenant and span id: the earliest stored copy and its copy count.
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
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY landscape, span_id
    ORDER BY ingested_at, start_ns, duration_ns, parent_span_id, object_id, entity_id, func_name, commit_hash) AS rn,
    count(*) OVER (PARTITION BY landscape, span_id) AS copies
  FROM spans
)
SELECT landscape, span_id, parent_span_id, object_id, entity_id, func_name, start_ns, duration_ns,
       commit_hash, ingested_at, copies
FROM ranked WHERE rn = 1
