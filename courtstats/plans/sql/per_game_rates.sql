-- per-game rates of every staged extract row
WITH @ranked_totals@
SELECT extract_id, player_id, gp, pts_per_game, reb_per_game, ast_per_game, tov_per_game, stl_per_game, blk_per_game, min_per_game FROM ranked_totals
