-- season totals and points per game per player, season and season type
WITH @current_rows@,
t AS (
  SELECT player_id, season, season_type, CAST(count(min) AS INTEGER) AS gp,
    CAST(count(*) FILTER (WHERE min IS NOT NULL AND won) AS INTEGER) AS w,
    CAST(count(*) FILTER (WHERE min IS NOT NULL AND NOT won) AS INTEGER) AS l,
    sum(min) AS min, CAST(sum(pts) AS BIGINT) AS pts, CAST(sum(reb) AS BIGINT) AS reb, CAST(sum(ast) AS BIGINT) AS ast, CAST(sum(stl) AS BIGINT) AS stl, CAST(sum(blk) AS BIGINT) AS blk, CAST(sum(tov) AS BIGINT) AS tov, CAST(sum(fgm) AS BIGINT) AS fgm, CAST(sum(fga) AS BIGINT) AS fga, CAST(sum(fg3m) AS BIGINT) AS fg3m, CAST(sum(fg3a) AS BIGINT) AS fg3a, CAST(sum(ftm) AS BIGINT) AS ftm, CAST(sum(fta) AS BIGINT) AS fta, CAST(sum(dd2) AS BIGINT) AS dd2, CAST(sum(td3) AS BIGINT) AS td3
  FROM current_rows GROUP BY player_id, season, season_type
)
SELECT *, CASE WHEN (gp) > 0 THEN CAST(ROUND(CAST(CAST(((pts) / (gp)) AS VARCHAR) AS DECIMAL(38,24)), 1) AS DOUBLE) END AS pts_per_game FROM t
