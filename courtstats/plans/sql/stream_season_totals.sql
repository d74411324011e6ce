-- the streamed season totals equal the batch totals over current rows
WITH @current_rows@,
t AS (
  SELECT player_id, season, season_type, CAST(count(min) AS INTEGER) AS gp,
    CAST(sum(pts) AS BIGINT) AS pts, CAST(sum(reb) AS BIGINT) AS reb, CAST(sum(ast) AS BIGINT) AS ast
  FROM current_rows GROUP BY player_id, season, season_type
)
SELECT *, CASE WHEN (gp) > 0 THEN CAST(ROUND(CAST(CAST(((pts) / (gp)) AS VARCHAR) AS DECIMAL(38,24)), 1) AS DOUBLE) END AS pts_per_game FROM t
