-- average points per game by player age
WITH @current_rows@,
t AS (SELECT age, count(DISTINCT player_id) AS players, count(*) AS games, CAST(sum(pts) AS BIGINT) AS pts
      FROM current_rows WHERE min IS NOT NULL AND age IS NOT NULL GROUP BY age)
SELECT *, CASE WHEN (games) > 0 THEN CAST(ROUND(CAST(CAST(((pts) / (games)) AS VARCHAR) AS DECIMAL(38,24)), 2) AS DOUBLE) END AS pts_per_game FROM t
