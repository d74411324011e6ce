-- scoring average over the last ten games played, at every game
WITH @current_rows@
SELECT player_id, game_id, game_date, pts,
  CAST(count(pts) OVER w AS INTEGER) AS games_in_window, avg(pts) OVER w AS avg_pts_last10
FROM current_rows WHERE min IS NOT NULL
WINDOW w AS (PARTITION BY player_id ORDER BY game_date, game_id ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
