-- scoring, rebounding and assists per 36 minutes
WITH @current_rows@,
t AS (SELECT player_id, season, season_type, sum(min) AS min, sum(pts) AS p, sum(reb) AS r, sum(ast) AS a
      FROM current_rows WHERE min IS NOT NULL GROUP BY player_id, season, season_type)
SELECT player_id, season, season_type, min, CASE WHEN (min) > 0 THEN CAST(ROUND(CAST(CAST(((36 * p) / (min)) AS VARCHAR) AS DECIMAL(38,24)), 1) AS DOUBLE) END AS pts_per36,
  CASE WHEN (min) > 0 THEN CAST(ROUND(CAST(CAST(((36 * r) / (min)) AS VARCHAR) AS DECIMAL(38,24)), 1) AS DOUBLE) END AS reb_per36, CASE WHEN (min) > 0 THEN CAST(ROUND(CAST(CAST(((36 * a) / (min)) AS VARCHAR) AS DECIMAL(38,24)), 1) AS DOUBLE) END AS ast_per36
FROM t
