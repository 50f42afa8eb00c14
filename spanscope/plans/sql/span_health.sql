-- Per-tenant data quality of the span table.
WITH r AS (
  SELECT landscape_token, coalesce(span_id, '') AS span_id, coalesce(parent_span_id, '') AS parent_span_id
  FROM trace_spans
),
ids AS (SELECT DISTINCT landscape_token, span_id FROM r WHERE span_id <> ''),
orph AS (
  SELECT r.landscape_token, count(*) AS n FROM r
  WHERE r.span_id <> '' AND r.parent_span_id <> ''
    AND NOT EXISTS (SELECT 1 FROM ids WHERE ids.landscape_token = r.landscape_token AND ids.span_id = r.parent_span_id)
  GROUP BY 1
),
base AS (
  SELECT landscape_token, count(*) AS row_count,
         CAST(sum(CASE WHEN span_id = '' THEN 1 ELSE 0 END) AS BIGINT) AS empty_id_rows,
         count(DISTINCT CASE WHEN span_id <> '' THEN span_id END) AS distinct_spans,
         CAST(sum(CASE WHEN span_id <> '' AND parent_span_id = '' THEN 1 ELSE 0 END) AS BIGINT) AS root_rows
  FROM r GROUP BY 1
)
SELECT b.landscape_token, row_count, empty_id_rows, distinct_spans,
       row_count - empty_id_rows - distinct_spans AS repeated_rows, root_rows, coalesce(o.n, 0) AS orphan_rows
FROM base b LEFT JOIN orph o ON o.landscape_token = b.landscape_token
