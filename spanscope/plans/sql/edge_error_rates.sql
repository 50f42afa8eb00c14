-- Calls, failed calls and failure share per directed edge and child commit.
WITH spans AS (
  SELECT landscape_token AS landscape, coalesce(span_id, '') AS span_id,
         coalesce(parent_span_id, '') AS parent_span_id, coalesce(object_id, '') AS object_id,
         coalesce(attributes['vcs.ref.head.revision'], '') AS commit_hash, status_code
  FROM trace_spans WHERE coalesce(span_id, '') <> ''
)
SELECT c.landscape, c.commit_hash, p.object_id AS source_id, c.object_id AS target_id,
       count(*) AS call_count,
       CAST(sum(CASE WHEN c.status_code = 'STATUS_CODE_ERROR' THEN 1 ELSE 0 END) AS BIGINT) AS error_count,
       sum(CASE WHEN c.status_code = 'STATUS_CODE_ERROR' THEN 1 ELSE 0 END) / count(*) AS error_rate
FROM spans c JOIN spans p ON c.landscape = p.landscape AND c.parent_span_id = p.span_id
GROUP BY 1, 2, 3, 4
