typed_totals AS (
  SELECT DISTINCT CAST(extract_id AS BIGINT) AS extract_id,
    TRY_CAST(regexp_extract(trim(PLAYER_ID), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS BIGINT) AS player_id,
    PLAYER_NAME AS player_name,
    NICKNAME AS nickname,
    TRY_CAST(regexp_extract(trim(TEAM_ID), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS BIGINT) AS team_id,
    TEAM_ABBREVIATION AS team_abbreviation,
    TRY_CAST(trim(AGE) AS DOUBLE) AS age,
    TRY_CAST(regexp_extract(trim(GP), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS gp,
    TRY_CAST(regexp_extract(trim(W), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS w,
    TRY_CAST(regexp_extract(trim(L), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS l,
    TRY_CAST(trim(W_PCT) AS DOUBLE) AS w_pct,
    TRY_CAST(trim(MIN) AS DOUBLE) AS min,
    TRY_CAST(regexp_extract(trim(FGM), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fgm,
    TRY_CAST(regexp_extract(trim(FGA), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fga,
    TRY_CAST(trim(FG_PCT) AS DOUBLE) AS fg_pct,
    TRY_CAST(regexp_extract(trim(FG3M), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fg3m,
    TRY_CAST(regexp_extract(trim(FG3A), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fg3a,
    TRY_CAST(trim(FG3_PCT) AS DOUBLE) AS fg3_pct,
    TRY_CAST(regexp_extract(trim(FTM), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS ftm,
    TRY_CAST(regexp_extract(trim(FTA), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fta,
    TRY_CAST(trim(FT_PCT) AS DOUBLE) AS ft_pct,
    TRY_CAST(regexp_extract(trim(OREB), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS oreb,
    TRY_CAST(regexp_extract(trim(DREB), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS dreb,
    TRY_CAST(regexp_extract(trim(REB), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS reb,
    TRY_CAST(regexp_extract(trim(AST), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS ast,
    TRY_CAST(regexp_extract(trim(TOV), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS tov,
    TRY_CAST(regexp_extract(trim(STL), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS stl,
    TRY_CAST(regexp_extract(trim(BLK), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS blk,
    TRY_CAST(regexp_extract(trim(BLKA), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS blka,
    TRY_CAST(regexp_extract(trim(PF), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS pf,
    TRY_CAST(regexp_extract(trim(PFD), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS pfd,
    TRY_CAST(regexp_extract(trim(PTS), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS pts,
    TRY_CAST(regexp_extract(trim(PLUS_MINUS), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS plus_minus,
    TRY_CAST(trim(NBA_FANTASY_PTS) AS DOUBLE) AS nba_fantasy_pts,
    TRY_CAST(regexp_extract(trim(DD2), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS dd2,
    TRY_CAST(regexp_extract(trim(TD3), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS td3,
    TRY_CAST(regexp_extract(trim(GP_RANK), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS gp_rank,
    TRY_CAST(regexp_extract(trim(W_RANK), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS w_rank,
    TRY_CAST(regexp_extract(trim(L_RANK), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS l_rank,
    TRY_CAST(regexp_extract(trim(W_PCT_RANK), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS w_pct_rank,
    TRY_CAST(regexp_extract(trim(MIN_RANK), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS min_rank,
    TRY_CAST(regexp_extract(trim(FGM_RANK), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fgm_rank,
    TRY_CAST(regexp_extract(trim(FGA_RANK), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fga_rank,
    TRY_CAST(regexp_extract(trim(FG_PCT_RANK), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fg_pct_rank,
    TRY_CAST(regexp_extract(trim(FG3M_RANK), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fg3m_rank,
    TRY_CAST(regexp_extract(trim(FG3A_RANK), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fg3a_rank,
    TRY_CAST(regexp_extract(trim(FG3_PCT_RANK), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fg3_pct_rank,
    TRY_CAST(regexp_extract(trim(FTM_RANK), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS ftm_rank,
    TRY_CAST(regexp_extract(trim(FTA_RANK), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS fta_rank,
    TRY_CAST(regexp_extract(trim(FT_PCT_RANK), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS ft_pct_rank,
    TRY_CAST(regexp_extract(trim(OREB_RANK), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS oreb_rank,
    TRY_CAST(regexp_extract(trim(DREB_RANK), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS dreb_rank,
    TRY_CAST(regexp_extract(trim(REB_RANK), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS reb_rank,
    TRY_CAST(regexp_extract(trim(AST_RANK), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS ast_rank,
    TRY_CAST(regexp_extract(trim(TOV_RANK), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS tov_rank,
    TRY_CAST(regexp_extract(trim(STL_RANK), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS stl_rank,
    TRY_CAST(regexp_extract(trim(BLK_RANK), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS blk_rank,
    TRY_CAST(regexp_extract(trim(BLKA_RANK), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS blka_rank,
    TRY_CAST(regexp_extract(trim(PF_RANK), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS pf_rank,
    TRY_CAST(regexp_extract(trim(PFD_RANK), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS pfd_rank,
    TRY_CAST(regexp_extract(trim(PTS_RANK), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS pts_rank,
    TRY_CAST(regexp_extract(trim(PLUS_MINUS_RANK), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS plus_minus_rank,
    TRY_CAST(regexp_extract(trim(NBA_FANTASY_PTS_RANK), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS nba_fantasy_pts_rank,
    TRY_CAST(regexp_extract(trim(DD2_RANK), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS dd2_rank,
    TRY_CAST(regexp_extract(trim(TD3_RANK), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS td3_rank
  FROM totals_extract
),
rated_totals AS (
  SELECT *, current_date AS ingestion_date,
    CASE WHEN (gp) > 0 THEN CAST(ROUND(CAST(CAST(((pts) / (gp)) AS VARCHAR) AS DECIMAL(38,24)), 1) AS DOUBLE) END AS pts_per_game,
    CASE WHEN (gp) > 0 THEN CAST(ROUND(CAST(CAST(((reb) / (gp)) AS VARCHAR) AS DECIMAL(38,24)), 1) AS DOUBLE) END AS reb_per_game,
    CASE WHEN (gp) > 0 THEN CAST(ROUND(CAST(CAST(((ast) / (gp)) AS VARCHAR) AS DECIMAL(38,24)), 1) AS DOUBLE) END AS ast_per_game,
    CASE WHEN (gp) > 0 THEN CAST(ROUND(CAST(CAST(((tov) / (gp)) AS VARCHAR) AS DECIMAL(38,24)), 1) AS DOUBLE) END AS tov_per_game,
    CASE WHEN (gp) > 0 THEN CAST(ROUND(CAST(CAST(((stl) / (gp)) AS VARCHAR) AS DECIMAL(38,24)), 1) AS DOUBLE) END AS stl_per_game,
    CASE WHEN (gp) > 0 THEN CAST(ROUND(CAST(CAST(((blk) / (gp)) AS VARCHAR) AS DECIMAL(38,24)), 1) AS DOUBLE) END AS blk_per_game,
    CASE WHEN (gp) > 0 THEN CAST(ROUND(CAST(CAST(((min) / (gp)) AS VARCHAR) AS DECIMAL(38,24)), 1) AS DOUBLE) END AS min_per_game,
    CASE WHEN (fga) > 0 THEN CAST(ROUND(CAST(CAST(((pts) / (fga)) AS VARCHAR) AS DECIMAL(38,24)), 2) AS DOUBLE) END AS pts_per_shot
  FROM typed_totals
),
ranked_totals AS (
  SELECT extract_id, player_id, player_name, nickname, team_id, team_abbreviation, age, gp, w, l, w_pct, min, fgm, fga, fg_pct, fg3m, fg3a, fg3_pct, ftm, fta, ft_pct, oreb, dreb, reb, ast, tov, stl, blk, blka, pf, pfd, pts, plus_minus, nba_fantasy_pts, dd2, td3, ingestion_date, pts_per_game, reb_per_game, ast_per_game, tov_per_game, stl_per_game, blk_per_game, min_per_game, gp_rank, w_rank, l_rank, w_pct_rank, min_rank, fgm_rank, fga_rank, fg_pct_rank, fg3m_rank, fg3a_rank, fg3_pct_rank, ftm_rank, fta_rank, ft_pct_rank, oreb_rank, dreb_rank, reb_rank, ast_rank, tov_rank, stl_rank, blk_rank, blka_rank, pf_rank, pfd_rank, pts_rank, plus_minus_rank, nba_fantasy_pts_rank, dd2_rank, td3_rank, pts_per_game_rank, reb_per_game_rank, ast_per_game_rank, tov_per_game_rank, stl_per_game_rank, blk_per_game_rank, min_per_game_rank, pts_per_shot, pts_per_shot_rank FROM (
    SELECT *,
    CAST(rank() OVER (PARTITION BY extract_id ORDER BY pts_per_game DESC NULLS LAST) AS INTEGER) AS pts_per_game_rank,
    CAST(rank() OVER (PARTITION BY extract_id ORDER BY reb_per_game DESC NULLS LAST) AS INTEGER) AS reb_per_game_rank,
    CAST(rank() OVER (PARTITION BY extract_id ORDER BY ast_per_game DESC NULLS LAST) AS INTEGER) AS ast_per_game_rank,
    CAST(rank() OVER (PARTITION BY extract_id ORDER BY tov_per_game ASC NULLS FIRST) AS INTEGER) AS tov_per_game_rank,
    CAST(rank() OVER (PARTITION BY extract_id ORDER BY stl_per_game DESC NULLS LAST) AS INTEGER) AS stl_per_game_rank,
    CAST(rank() OVER (PARTITION BY extract_id ORDER BY blk_per_game DESC NULLS LAST) AS INTEGER) AS blk_per_game_rank,
    CAST(rank() OVER (PARTITION BY extract_id ORDER BY min_per_game DESC NULLS LAST) AS INTEGER) AS min_per_game_rank,
    CAST(rank() OVER (PARTITION BY extract_id ORDER BY pts_per_shot DESC NULLS LAST) AS INTEGER) AS pts_per_shot_rank
    FROM rated_totals)
)
