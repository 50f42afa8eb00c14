-- Tokens in spans or requests missing from the registry.
WITH s AS (SELECT landscape_token, count(*) AS n FROM trace_spans GROUP BY 1),
r AS (SELECT landscape_token, count(*) AS n FROM api_requests GROUP BY 1),
seen AS (
  SELECT coalesce(s.landscape_token, r.landscape_token) AS landscape_token,
         coalesce(s.n, 0) AS span_rows, coalesce(r.n, 0) AS request_rows
  FROM s FULL OUTER JOIN r ON s.landscape_token = r.landscape_token
)
SELECT * FROM seen
WHERE landscape_token <> '' AND landscape_token NOT IN (SELECT landscape_token FROM landscapes)
