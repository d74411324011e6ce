-- every version of player_stats, and whether it is the last of its month
WITH @ranked_totals@,
landed AS (SELECT extract_id AS version, max(landed_at) AS landed_at FROM totals_extract GROUP BY extract_id),
sizes AS (
  SELECT version, count(DISTINCT player_id) + count(*) FILTER (WHERE player_id IS NULL) AS table_rows
  FROM landed JOIN ranked_totals ON extract_id <= version GROUP BY version
)
SELECT version, landed_at, table_rows,
  version = max(version) OVER (PARTITION BY date_trunc('month', landed_at)) AS kept
FROM landed JOIN sizes USING (version)
