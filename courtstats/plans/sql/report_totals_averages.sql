-- season totals beside per-game averages
WITH @player_stats@
SELECT player_id, player_name, team_abbreviation, gp, pts, reb, ast, tov, stl, blk, min,
  pts_per_game, reb_per_game, ast_per_game, tov_per_game, stl_per_game, blk_per_game, min_per_game
FROM player_stats
