-- typed 64-column season totals per player from the feed
WITH @current_rows@,
f AS (SELECT * FROM current_rows WHERE season = '2024-25' AND season_type = 'Regular Season' AND game_date <= DATE '2025-03-01'),
t AS (
  SELECT
    player_id AS "PLAYER_ID",
    arg_max_null(player_name, (game_date, game_id, is_home)) AS "PLAYER_NAME",
    arg_max_null(nickname, (game_date, game_id, is_home)) AS "NICKNAME",
    arg_max_null(team_id, (game_date, game_id, is_home)) AS "TEAM_ID",
    arg_max_null(team_abbreviation, (game_date, game_id, is_home)) AS "TEAM_ABBREVIATION",
    arg_max_null(age, (game_date, game_id, is_home)) AS "AGE",
    CAST(count(min) AS INTEGER) AS "GP",
    CAST(count(*) FILTER (WHERE min IS NOT NULL AND won) AS INTEGER) AS "W",
    CAST(count(*) FILTER (WHERE min IS NOT NULL AND NOT won) AS INTEGER) AS "L",
    sum(min) AS "MIN",
    CAST(sum(CAST(nba_fantasy_pts AS DECIMAL(18,1))) AS DOUBLE) AS "NBA_FANTASY_PTS",
    CAST(sum(fgm) AS INTEGER) AS "FGM",
    CAST(sum(fga) AS INTEGER) AS "FGA",
    CAST(sum(fg3m) AS INTEGER) AS "FG3M",
    CAST(sum(fg3a) AS INTEGER) AS "FG3A",
    CAST(sum(ftm) AS INTEGER) AS "FTM",
    CAST(sum(fta) AS INTEGER) AS "FTA",
    CAST(sum(oreb) AS INTEGER) AS "OREB",
    CAST(sum(dreb) AS INTEGER) AS "DREB",
    CAST(sum(reb) AS INTEGER) AS "REB",
    CAST(sum(ast) AS INTEGER) AS "AST",
    CAST(sum(tov) AS INTEGER) AS "TOV",
    CAST(sum(stl) AS INTEGER) AS "STL",
    CAST(sum(blk) AS INTEGER) AS "BLK",
    CAST(sum(blka) AS INTEGER) AS "BLKA",
    CAST(sum(pf) AS INTEGER) AS "PF",
    CAST(sum(pfd) AS INTEGER) AS "PFD",
    CAST(sum(pts) AS INTEGER) AS "PTS",
    CAST(sum(plus_minus) AS INTEGER) AS "PLUS_MINUS",
    CAST(sum(dd2) AS INTEGER) AS "DD2",
    CAST(sum(td3) AS INTEGER) AS "TD3"
  FROM f GROUP BY player_id
),
p AS (SELECT *, CASE WHEN ("GP") > 0 THEN CAST(ROUND(CAST(CAST((("W") / ("GP")) AS VARCHAR) AS DECIMAL(38,24)), 3) AS DOUBLE) END AS "W_PCT", CASE WHEN ("FGA") > 0 THEN CAST(ROUND(CAST(CAST((("FGM") / ("FGA")) AS VARCHAR) AS DECIMAL(38,24)), 3) AS DOUBLE) END AS "FG_PCT", CASE WHEN ("FG3A") > 0 THEN CAST(ROUND(CAST(CAST((("FG3M") / ("FG3A")) AS VARCHAR) AS DECIMAL(38,24)), 3) AS DOUBLE) END AS "FG3_PCT", CASE WHEN ("FTA") > 0 THEN CAST(ROUND(CAST(CAST((("FTM") / ("FTA")) AS VARCHAR) AS DECIMAL(38,24)), 3) AS DOUBLE) END AS "FT_PCT" FROM t)
SELECT "PLAYER_ID", "PLAYER_NAME", "NICKNAME", "TEAM_ID", "TEAM_ABBREVIATION", "AGE", "GP", "W", "L", "W_PCT", "MIN", "FGM", "FGA", "FG_PCT", "FG3M", "FG3A", "FG3_PCT", "FTM", "FTA", "FT_PCT", "OREB", "DREB", "REB", "AST", "TOV", "STL", "BLK", "BLKA", "PF", "PFD", "PTS", "PLUS_MINUS", "NBA_FANTASY_PTS", "DD2", "TD3", CAST(rank() OVER (ORDER BY "GP" DESC NULLS LAST) AS INTEGER) AS "GP_RANK", CAST(rank() OVER (ORDER BY "W" DESC NULLS LAST) AS INTEGER) AS "W_RANK", CAST(rank() OVER (ORDER BY "L" DESC NULLS LAST) AS INTEGER) AS "L_RANK", CAST(rank() OVER (ORDER BY "W_PCT" DESC NULLS LAST) AS INTEGER) AS "W_PCT_RANK", CAST(rank() OVER (ORDER BY "MIN" DESC NULLS LAST) AS INTEGER) AS "MIN_RANK", CAST(rank() OVER (ORDER BY "FGM" DESC NULLS LAST) AS INTEGER) AS "FGM_RANK", CAST(rank() OVER (ORDER BY "FGA" DESC NULLS LAST) AS INTEGER) AS "FGA_RANK", CAST(rank() OVER (ORDER BY "FG_PCT" DESC NULLS LAST) AS INTEGER) AS "FG_PCT_RANK", CAST(rank() OVER (ORDER BY "FG3M" DESC NULLS LAST) AS INTEGER) AS "FG3M_RANK", CAST(rank() OVER (ORDER BY "FG3A" DESC NULLS LAST) AS INTEGER) AS "FG3A_RANK", CAST(rank() OVER (ORDER BY "FG3_PCT" DESC NULLS LAST) AS INTEGER) AS "FG3_PCT_RANK", CAST(rank() OVER (ORDER BY "FTM" DESC NULLS LAST) AS INTEGER) AS "FTM_RANK", CAST(rank() OVER (ORDER BY "FTA" DESC NULLS LAST) AS INTEGER) AS "FTA_RANK", CAST(rank() OVER (ORDER BY "FT_PCT" DESC NULLS LAST) AS INTEGER) AS "FT_PCT_RANK", CAST(rank() OVER (ORDER BY "OREB" DESC NULLS LAST) AS INTEGER) AS "OREB_RANK", CAST(rank() OVER (ORDER BY "DREB" DESC NULLS LAST) AS INTEGER) AS "DREB_RANK", CAST(rank() OVER (ORDER BY "REB" DESC NULLS LAST) AS INTEGER) AS "REB_RANK", CAST(rank() OVER (ORDER BY "AST" DESC NULLS LAST) AS INTEGER) AS "AST_RANK", CAST(rank() OVER (ORDER BY "TOV" ASC NULLS FIRST) AS INTEGER) AS "TOV_RANK", CAST(rank() OVER (ORDER BY "STL" DESC NULLS LAST) AS INTEGER) AS "STL_RANK", CAST(rank() OVER (ORDER BY "BLK" DESC NULLS LAST) AS INTEGER) AS "BLK_RANK", CAST(rank() OVER (ORDER BY "BLKA" DESC NULLS LAST) AS INTEGER) AS "BLKA_RANK", CAST(rank() OVER (ORDER BY "PF" DESC NULLS LAST) AS INTEGER) AS "PF_RANK", CAST(rank() OVER (ORDER BY "PFD" DESC NULLS LAST) AS INTEGER) AS "PFD_RANK", CAST(rank() OVER (ORDER BY "PTS" DESC NULLS LAST) AS INTEGER) AS "PTS_RANK", CAST(rank() OVER (ORDER BY "PLUS_MINUS" DESC NULLS LAST) AS INTEGER) AS "PLUS_MINUS_RANK", CAST(rank() OVER (ORDER BY "NBA_FANTASY_PTS" DESC NULLS LAST) AS INTEGER) AS "NBA_FANTASY_PTS_RANK", CAST(rank() OVER (ORDER BY "DD2" DESC NULLS LAST) AS INTEGER) AS "DD2_RANK", CAST(rank() OVER (ORDER BY "TD3" DESC NULLS LAST) AS INTEGER) AS "TD3_RANK" FROM p
