-- per player and season: current rows, rows not played, rows played
WITH @current_rows@
SELECT player_id, season, CAST(count(*) AS INTEGER) AS rows, CAST(count(*) FILTER (WHERE min IS NULL) AS INTEGER) AS dnp_rows,
  CAST(count(min) AS INTEGER) AS played_rows
FROM current_rows WHERE player_id <> 39000000000 GROUP BY player_id, season
