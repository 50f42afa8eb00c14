-- Rows stored more than ten minutes after their span ended, with the lag in microseconds.
WITH lagged AS (
  SELECT landscape_token, span_id, start_ns, duration_ns, ingested_at,
         epoch_us(ingested_at) - ((start_ns + duration_ns) - (((start_ns + duration_ns) % 1000) + 1000) % 1000) // 1000 AS lag_us
  FROM trace_spans
)
SELECT * FROM lagged WHERE lag_us > 600000000
