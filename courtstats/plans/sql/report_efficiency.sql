-- points per shot against volume, ranks as stored
WITH @player_stats@
SELECT player_id, player_name, fga, pts_per_game, pts_per_shot, pts_per_game_rank, pts_per_shot_rank
FROM player_stats WHERE fga IS NOT NULL AND fga >= 0
