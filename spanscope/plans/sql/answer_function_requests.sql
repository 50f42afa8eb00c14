-- Function breakdown answer of every valid logged function-detail request.
WITH pieces AS (
  SELECT *, list_transform(string_split(query_string, '&'), lambda p: {
      'k': url_decode(replace(CASE WHEN strpos(p, '=') > 0 THEN p[1:strpos(p, '=') - 1] ELSE p END, '+', ' ')),
      'v': url_decode(replace(CASE WHEN strpos(p, '=') > 0 THEN p[strpos(p, '=') + 1:] ELSE '' END, '+', ' '))
  }) AS kv
  FROM api_requests
),
firsts AS (
  SELECT *,
    coalesce(list_filter(kv, lambda x: x.k = 'newest')[1].v, '') AS newest_t,
    coalesce(list_filter(kv, lambda x: x.k = 'oldest')[1].v, '') AS oldest_t,
    coalesce(list_filter(kv, lambda x: x.k = 'size')[1].v, '') AS size_t,
    coalesce(list_filter(kv, lambda x: x.k = 'from')[1].v, '') AS from_t,
    coalesce(list_filter(kv, lambda x: x.k = 'to')[1].v, '') AS to_t,
    coalesce(list_filter(kv, lambda x: x.k = 'commit')[1].v, '') AS commit_t
  FROM pieces
),
nums AS (
  SELECT *,
    CASE WHEN regexp_full_match(newest_t, '[0-9]{1,20}') AND CAST(newest_t AS HUGEINT) <= 18446744073709551615 THEN CAST(newest_t AS HUGEINT) END AS newest_p,
    CASE WHEN regexp_full_match(oldest_t, '[0-9]{1,20}') AND CAST(oldest_t AS HUGEINT) <= 18446744073709551615 THEN CAST(oldest_t AS HUGEINT) END AS oldest_p,
    CASE WHEN regexp_full_match(size_t, '[0-9]{1,20}') AND CAST(size_t AS HUGEINT) <= 18446744073709551615 THEN CAST(size_t AS HUGEINT) END AS size_p,
    CASE WHEN regexp_full_match(from_t, '[0-9]{1,20}') AND CAST(from_t AS HUGEINT) <= 18446744073709551615 THEN CAST(from_t AS HUGEINT) END AS from_p,
    CASE WHEN regexp_full_match(to_t, '[0-9]{1,20}') AND CAST(to_t AS HUGEINT) <= 18446744073709551615 THEN CAST(to_t AS HUGEINT) END AS to_p
  FROM firsts
),
vals AS (
  SELECT *,
    coalesce(newest_p, 0) AS newest_v, coalesce(oldest_p, 0) AS oldest_v,
    coalesce(size_p * 1000000, 10000000000) AS bucket_v, coalesce(from_p, 0) AS from_v
  FROM nums
),
parsed AS (
SELECT request_id, route,
  CASE
    WHEN landscape_token = '' OR (route = 'functions' AND (coalesce(source_id, '') = '' OR coalesce(target_id, '') = '')) THEN 'rejected'
    WHEN route = 'timestamps' AND (bucket_v = 0 OR bucket_v > 9223372036854775807 OR newest_v > 9223372036854775807 OR oldest_v > 9223372036854775807) THEN 'invalid'
    WHEN route IN ('communication', 'functions') AND from_v > 9223372036854775807 THEN 'invalid'
    ELSE 'ok'
  END AS status,
  landscape_token,
  CASE WHEN route = 'functions' THEN source_id END AS source_id,
  CASE WHEN route = 'functions' THEN target_id END AS target_id,
  CASE WHEN method = 'GET' THEN commit_t END AS commit,
  CASE WHEN route = 'timestamps' AND newest_v <= 9223372036854775807 THEN CAST(newest_v AS BIGINT) END AS newest_ns,
  CASE WHEN route = 'timestamps' AND oldest_v <= 9223372036854775807 THEN CAST(oldest_v AS BIGINT) END AS oldest_ns,
  CASE WHEN route = 'timestamps' AND bucket_v <= 9223372036854775807 THEN CAST(bucket_v AS BIGINT) END AS bucket_ns,
  CASE WHEN route IN ('communication', 'functions') AND from_v <= 9223372036854775807 THEN CAST(from_v AS BIGINT) END AS from_ns,
  CASE WHEN route IN ('communication', 'functions') AND to_p <= 9223372036854775807 THEN CAST(to_p AS BIGINT) END AS to_ns
FROM vals
),
spans AS (
  SELECT landscape_token AS landscape,
         coalesce(span_id, '') AS span_id,
         coalesce(parent_span_id, '') AS parent_span_id,
         coalesce(object_id, '') AS object_id,
         coalesce(entity_id, '') AS entity_id,
         coalesce(func_name, '') AS func_name,
         start_ns, duration_ns,
         coalesce(attributes['vcs.ref.head.revision'], '') AS commit_hash
  FROM trace_spans
  WHERE coalesce(span_id, '') <> ''
),
calls AS (
  SELECT c.landscape, c.commit_hash, p.object_id AS source_id, c.object_id AS target_id,
         c.entity_id, c.func_name, c.start_ns, c.duration_ns
  FROM spans c JOIN spans p ON c.landscape = p.landscape AND c.parent_span_id = p.span_id
),
req AS (SELECT * FROM parsed WHERE status = 'ok' AND route = 'functions')
SELECT r.request_id, c.entity_id AS id, c.func_name AS name, c.target_id = r.target_id AS is_forward,
       count(*) AS call_count, CAST(sum(c.duration_ns) AS BIGINT) AS execution_time
FROM req r JOIN calls c ON c.landscape = r.landscape_token AND c.commit_hash = r.commit
WHERE ((c.source_id = r.source_id AND c.target_id = r.target_id) OR (c.source_id = r.target_id AND c.target_id = r.source_id))
  AND c.start_ns >= r.from_ns AND (r.to_ns IS NULL OR c.start_ns <= r.to_ns)
GROUP BY r.request_id, c.entity_id, c.target_id, c.func_name, r.target_id
