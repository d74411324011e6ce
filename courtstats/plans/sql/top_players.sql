-- the first 10 players by points per game, ties by player id
WITH @player_stats@
SELECT CAST(row_number() OVER (ORDER BY pts_per_game DESC, player_id) AS INTEGER) AS position,
  player_id, player_name, CAST(pts_per_game AS DOUBLE) AS metric_value
FROM player_stats WHERE pts_per_game IS NOT NULL AND player_id IS NOT NULL
ORDER BY pts_per_game DESC, player_id LIMIT 10
