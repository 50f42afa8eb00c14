-- Attribute keys per tenant: presence, distinct and empty values, longest value.
WITH entries AS (
  SELECT landscape_token, unnest(map_keys(attributes)) AS key, unnest(map_values(attributes)) AS value
  FROM trace_spans
)
SELECT landscape_token, key, count(*) AS span_count, count(DISTINCT value) AS distinct_values,
       CAST(sum(CASE WHEN value = '' THEN 1 ELSE 0 END) AS BIGINT) AS empty_count,
       CAST(max(length(value)) AS BIGINT) AS max_value_chars
FROM entries GROUP BY 1, 2
