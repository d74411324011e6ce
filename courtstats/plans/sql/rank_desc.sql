-- the seven highest-first rate ranks within each extract
WITH @ranked_totals@
SELECT extract_id, player_id, pts_per_game_rank, reb_per_game_rank, ast_per_game_rank, stl_per_game_rank, blk_per_game_rank, min_per_game_rank, pts_per_shot_rank FROM ranked_totals
