-- landed files against the routed write events announcing them
WITH @routed@,
landed AS (
  SELECT source_file AS key, 'stats' AS dataset, count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM totals_extract t2 WHERE t2.source_file = t.source_file)) AS duplicate_rows
  FROM totals_extract t GROUP BY source_file
  UNION ALL
  SELECT source_file, 'profiles', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM profile_extract p2 WHERE p2.source_file = p.source_file))
  FROM profile_extract p GROUP BY source_file
),
ev AS (SELECT key, any_value(dataset) AS dataset, count(DISTINCT event_id) AS events, min(event_time) AS first_event_time FROM routed GROUP BY key)
SELECT coalesce(l.key, e.key) AS key, coalesce(l.dataset, e.dataset) AS dataset, CAST(coalesce(l.rows, 0) AS BIGINT) AS rows,
  CAST(coalesce(l.duplicate_rows, 0) AS BIGINT) AS duplicate_rows, CAST(coalesce(e.events, 0) AS BIGINT) AS events, e.first_event_time
FROM landed l FULL JOIN ev e ON l.key = e.key
