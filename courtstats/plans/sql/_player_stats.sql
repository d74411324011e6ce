@ranked_totals@,
player_stats AS (
  SELECT player_id, player_name, nickname, team_id, team_abbreviation, age, gp, w, l, w_pct, min, fgm, fga, fg_pct, fg3m, fg3a, fg3_pct, ftm, fta, ft_pct, oreb, dreb, reb, ast, tov, stl, blk, blka, pf, pfd, pts, plus_minus, nba_fantasy_pts, dd2, td3, ingestion_date, pts_per_game, reb_per_game, ast_per_game, tov_per_game, stl_per_game, blk_per_game, min_per_game, gp_rank, w_rank, l_rank, w_pct_rank, min_rank, fgm_rank, fga_rank, fg_pct_rank, fg3m_rank, fg3a_rank, fg3_pct_rank, ftm_rank, fta_rank, ft_pct_rank, oreb_rank, dreb_rank, reb_rank, ast_rank, tov_rank, stl_rank, blk_rank, blka_rank, pf_rank, pfd_rank, pts_rank, plus_minus_rank, nba_fantasy_pts_rank, dd2_rank, td3_rank, pts_per_game_rank, reb_per_game_rank, ast_per_game_rank, tov_per_game_rank, stl_per_game_rank, blk_per_game_rank, min_per_game_rank, pts_per_shot, pts_per_shot_rank FROM ranked_totals WHERE player_id IS NOT NULL AND TRUE
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY extract_id DESC) = 1
  UNION ALL
  SELECT player_id, player_name, nickname, team_id, team_abbreviation, age, gp, w, l, w_pct, min, fgm, fga, fg_pct, fg3m, fg3a, fg3_pct, ftm, fta, ft_pct, oreb, dreb, reb, ast, tov, stl, blk, blka, pf, pfd, pts, plus_minus, nba_fantasy_pts, dd2, td3, ingestion_date, pts_per_game, reb_per_game, ast_per_game, tov_per_game, stl_per_game, blk_per_game, min_per_game, gp_rank, w_rank, l_rank, w_pct_rank, min_rank, fgm_rank, fga_rank, fg_pct_rank, fg3m_rank, fg3a_rank, fg3_pct_rank, ftm_rank, fta_rank, ft_pct_rank, oreb_rank, dreb_rank, reb_rank, ast_rank, tov_rank, stl_rank, blk_rank, blka_rank, pf_rank, pfd_rank, pts_rank, plus_minus_rank, nba_fantasy_pts_rank, dd2_rank, td3_rank, pts_per_game_rank, reb_per_game_rank, ast_per_game_rank, tov_per_game_rank, stl_per_game_rank, blk_per_game_rank, min_per_game_rank, pts_per_shot, pts_per_shot_rank FROM ranked_totals WHERE player_id IS NULL AND TRUE
)
