-- home and away scoring per player and season
WITH @current_rows@,
t AS (SELECT player_id, season, is_home, CAST(count(*) AS INTEGER) AS games, CAST(sum(pts) AS BIGINT) AS pts
      FROM current_rows WHERE min IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN (games) > 0 THEN CAST(ROUND(CAST(CAST(((pts) / (games)) AS VARCHAR) AS DECIMAL(38,24)), 1) AS DOUBLE) END AS pts_per_game FROM t
