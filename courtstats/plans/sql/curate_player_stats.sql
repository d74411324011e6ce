-- player_stats after applying every totals extract in order
WITH @player_stats@
SELECT player_id, player_name, gp, fga, pts, tov_rank, ingestion_date, pts_per_game, tov_per_game, min_per_game, pts_per_shot, pts_per_game_rank, tov_per_game_rank, pts_per_shot_rank FROM player_stats
