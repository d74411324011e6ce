-- the maximum points per game
WITH @player_stats@
SELECT max(pts_per_game) AS max_pts_per_game FROM player_stats
