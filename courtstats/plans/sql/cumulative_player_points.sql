-- game-by-game cumulative regular-season totals
WITH @current_rows@
SELECT player_id, season, game_id, game_date,
  CAST(count(*) OVER w AS INTEGER) AS cum_gp,
  CAST(sum(coalesce(pts, 0)) OVER w AS BIGINT) AS cum_pts,
  CAST(sum(coalesce(reb, 0)) OVER w AS BIGINT) AS cum_reb,
  CAST(sum(coalesce(ast, 0)) OVER w AS BIGINT) AS cum_ast
FROM current_rows WHERE min IS NOT NULL AND season_type = 'Regular Season'
WINDOW w AS (PARTITION BY player_id, season ORDER BY game_date, game_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
