-- Timelines at 1 s, 10 s, 1 min and 1 h buckets for every tenant and commit.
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
), sizes AS (SELECT unnest([1000000000, 10000000000, 60000000000, 3600000000000]) AS b)
SELECT landscape, commit_hash, CAST(b AS BIGINT) AS bucket_ns,
       start_ns - (((start_ns % b) + b) % b) AS epoch_ns, count(*) AS span_count
FROM spans, sizes GROUP BY 1, 2, 3, 4
