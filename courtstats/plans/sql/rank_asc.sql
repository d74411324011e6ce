-- the lowest-first turnover rank within each extract
WITH @ranked_totals@
SELECT extract_id, player_id, tov_per_game, tov_per_game_rank FROM ranked_totals
