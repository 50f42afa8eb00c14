-- Entities with at least 1% of their tenant's spans, with exact counts.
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
per AS (SELECT landscape, entity_id, count(*) AS c FROM spans GROUP BY 1, 2),
tot AS (SELECT landscape, sum(c) AS n FROM per GROUP BY 1)
SELECT per.landscape, entity_id, c AS approx_count
FROM per JOIN tot USING (landscape)
WHERE entity_id <> '' AND c >= n * 0.01::DECIMAL(4,3)
