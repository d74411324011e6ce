-- type, rows, nulls and distinct values of every column of the curated tables
WITH @player_stats@, @player_metadata@,
cells AS (
  SELECT 'player_stats' AS table_name, column_name, value
  FROM (SELECT COLUMNS(*)::VARCHAR FROM player_stats) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
  UNION ALL
  SELECT 'player_metadata', column_name, value
  FROM (SELECT COLUMNS(*)::VARCHAR FROM player_metadata) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
)
SELECT table_name, column_name,
  CASE WHEN column_name IN ('player_id', 'team_id') THEN 'bigint'
    WHEN column_name IN ('player_name', 'nickname', 'team_abbreviation', 'team_name', 'position', 'height', 'country') THEN 'string'
    WHEN column_name IN ('ingestion_date', 'birthdate') THEN 'date'
    WHEN column_name IN ('age', 'min', 'nba_fantasy_pts', 'pts_per_shot', 'height_cm', 'weight_kg')
      OR regexp_matches(column_name, '(_pct|_per_game)$') THEN 'double'
    ELSE 'int' END AS data_type,
  count(*) AS rows, count(*) - count(value) AS nulls, count(DISTINCT value) AS distinct_values
FROM cells GROUP BY table_name, column_name
