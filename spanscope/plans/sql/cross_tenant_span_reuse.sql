-- Span ids stored under two or more tenants.
SELECT span_id, count(DISTINCT landscape_token) AS tenant_count,
       list_sort(list_distinct(list(landscape_token))) AS tenants
FROM trace_spans WHERE coalesce(span_id, '') <> ''
GROUP BY span_id HAVING count(DISTINCT landscape_token) >= 2
