-- Rows, late rows and worst lag per tenant and arrival hour.
WITH lagged AS (
  SELECT landscape_token, date_trunc('hour', ingested_at) AS hour_start,
         epoch_us(ingested_at) - ((start_ns + duration_ns) - (((start_ns + duration_ns) % 1000) + 1000) % 1000) // 1000 AS lag_us
  FROM trace_spans
)
SELECT landscape_token, hour_start, count(*) AS row_count,
       CAST(sum(CASE WHEN lag_us > 600000000 THEN 1 ELSE 0 END) AS BIGINT) AS late_count,
       max(lag_us) AS max_lag_us
FROM lagged GROUP BY 1, 2
