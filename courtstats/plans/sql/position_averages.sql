-- average per-game production by listed position
WITH @player_stats@, @player_metadata@
SELECT m.position, count(*) AS players, avg(s.pts_per_game) AS avg_pts_per_game,
  avg(s.reb_per_game) AS avg_reb_per_game, avg(s.ast_per_game) AS avg_ast_per_game
FROM player_stats s JOIN player_metadata m ON s.player_id = m.player_id GROUP BY m.position
