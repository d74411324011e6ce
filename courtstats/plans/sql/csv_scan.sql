-- landed totals read back from header CSV, every column as text
SELECT source_file, NULLIF("PLAYER_ID", '') AS "PLAYER_ID", NULLIF("PLAYER_NAME", '') AS "PLAYER_NAME", NULLIF("NICKNAME", '') AS "NICKNAME", NULLIF("TEAM_ID", '') AS "TEAM_ID", NULLIF("TEAM_ABBREVIATION", '') AS "TEAM_ABBREVIATION", NULLIF("AGE", '') AS "AGE", NULLIF("GP", '') AS "GP", NULLIF("W", '') AS "W", NULLIF("L", '') AS "L", NULLIF("W_PCT", '') AS "W_PCT", NULLIF("MIN", '') AS "MIN", NULLIF("FGM", '') AS "FGM", NULLIF("FGA", '') AS "FGA", NULLIF("FG_PCT", '') AS "FG_PCT", NULLIF("FG3M", '') AS "FG3M", NULLIF("FG3A", '') AS "FG3A", NULLIF("FG3_PCT", '') AS "FG3_PCT", NULLIF("FTM", '') AS "FTM", NULLIF("FTA", '') AS "FTA", NULLIF("FT_PCT", '') AS "FT_PCT", NULLIF("OREB", '') AS "OREB", NULLIF("DREB", '') AS "DREB", NULLIF("REB", '') AS "REB", NULLIF("AST", '') AS "AST", NULLIF("TOV", '') AS "TOV", NULLIF("STL", '') AS "STL", NULLIF("BLK", '') AS "BLK", NULLIF("BLKA", '') AS "BLKA", NULLIF("PF", '') AS "PF", NULLIF("PFD", '') AS "PFD", NULLIF("PTS", '') AS "PTS", NULLIF("PLUS_MINUS", '') AS "PLUS_MINUS", NULLIF("NBA_FANTASY_PTS", '') AS "NBA_FANTASY_PTS", NULLIF("DD2", '') AS "DD2", NULLIF("TD3", '') AS "TD3", NULLIF("GP_RANK", '') AS "GP_RANK", NULLIF("W_RANK", '') AS "W_RANK", NULLIF("L_RANK", '') AS "L_RANK", NULLIF("W_PCT_RANK", '') AS "W_PCT_RANK", NULLIF("MIN_RANK", '') AS "MIN_RANK", NULLIF("FGM_RANK", '') AS "FGM_RANK", NULLIF("FGA_RANK", '') AS "FGA_RANK", NULLIF("FG_PCT_RANK", '') AS "FG_PCT_RANK", NULLIF("FG3M_RANK", '') AS "FG3M_RANK", NULLIF("FG3A_RANK", '') AS "FG3A_RANK", NULLIF("FG3_PCT_RANK", '') AS "FG3_PCT_RANK", NULLIF("FTM_RANK", '') AS "FTM_RANK", NULLIF("FTA_RANK", '') AS "FTA_RANK", NULLIF("FT_PCT_RANK", '') AS "FT_PCT_RANK", NULLIF("OREB_RANK", '') AS "OREB_RANK", NULLIF("DREB_RANK", '') AS "DREB_RANK", NULLIF("REB_RANK", '') AS "REB_RANK", NULLIF("AST_RANK", '') AS "AST_RANK", NULLIF("TOV_RANK", '') AS "TOV_RANK", NULLIF("STL_RANK", '') AS "STL_RANK", NULLIF("BLK_RANK", '') AS "BLK_RANK", NULLIF("BLKA_RANK", '') AS "BLKA_RANK", NULLIF("PF_RANK", '') AS "PF_RANK", NULLIF("PFD_RANK", '') AS "PFD_RANK", NULLIF("PTS_RANK", '') AS "PTS_RANK", NULLIF("PLUS_MINUS_RANK", '') AS "PLUS_MINUS_RANK", NULLIF("NBA_FANTASY_PTS_RANK", '') AS "NBA_FANTASY_PTS_RANK", NULLIF("DD2_RANK", '') AS "DD2_RANK", NULLIF("TD3_RANK", '') AS "TD3_RANK" FROM totals_extract
