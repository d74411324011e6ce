-- per player and month: games and scoring average
WITH @current_rows@,
t AS (SELECT player_id, CAST(date_trunc('month', game_date) AS DATE) AS month, CAST(count(*) AS INTEGER) AS games,
      CAST(sum(pts) AS BIGINT) AS pts FROM current_rows WHERE min IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN (games) > 0 THEN CAST(ROUND(CAST(CAST(((pts) / (games)) AS VARCHAR) AS DECIMAL(38,24)), 2) AS DOUBLE) END AS pts_per_game FROM t
