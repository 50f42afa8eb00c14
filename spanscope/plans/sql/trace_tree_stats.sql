-- Shape of every trace over deduplicated spans.
WITH RECURSIVE spans AS (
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
), nodes AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY landscape, span_id
      ORDER BY ingested_at, start_ns, duration_ns, parent_span_id, object_id, entity_id, func_name, commit_hash, trace_id) AS rn
    FROM spans
  ) WHERE rn = 1
),
links AS (
  SELECT n.landscape, n.span_id, n.parent_span_id, n.trace_id, n.start_ns, n.duration_ns,
         p.span_id IS NOT NULL AS found,
         CASE WHEN p.span_id IS NOT NULL THEN n.parent_span_id END AS link
  FROM nodes n LEFT JOIN nodes p ON p.landscape = n.landscape AND p.span_id = n.parent_span_id
),
walk AS (
  SELECT landscape, span_id, link AS nxt, 0 AS hops FROM links
  UNION ALL
  SELECT w.landscape, w.span_id, l.link, w.hops + 1
  FROM walk w JOIN links l ON l.landscape = w.landscape AND l.span_id = w.nxt
  WHERE w.hops < 10000
),
depth AS (SELECT landscape, span_id, hops FROM walk WHERE nxt IS NULL)
SELECT l.landscape, l.trace_id, count(*) AS span_count,
       CAST(sum(CASE WHEN l.parent_span_id = '' THEN 1 ELSE 0 END) AS BIGINT) AS root_count,
       CAST(sum(CASE WHEN l.parent_span_id <> '' AND NOT l.found THEN 1 ELSE 0 END) AS BIGINT) AS orphan_count,
       CAST(max(d.hops) AS INTEGER) AS max_depth, min(l.start_ns) AS first_start_ns,
       max(l.start_ns + l.duration_ns) AS last_end_ns
FROM links l LEFT JOIN depth d ON d.landscape = l.landscape AND d.span_id = l.span_id
GROUP BY l.landscape, l.trace_id
