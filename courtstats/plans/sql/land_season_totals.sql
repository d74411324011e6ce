-- season totals per player up to 2025-03-01 of the 2024-25 regular season, with ranks
WITH @current_rows@,
f AS (SELECT * FROM current_rows WHERE season = '2024-25' AND season_type = 'Regular Season' AND game_date <= DATE '2025-03-01'),
t AS (
  SELECT player_id AS "PLAYER_ID",
    arg_max_null(player_name, (game_date, game_id, is_home)) AS "PLAYER_NAME",
    arg_max_null(team_abbreviation, (game_date, game_id, is_home)) AS "TEAM_ABBREVIATION",
    arg_max_null(age, (game_date, game_id, is_home)) AS "AGE",
    CAST(count(min) AS INTEGER) AS "GP",
    CAST(count(*) FILTER (WHERE min IS NOT NULL AND won) AS INTEGER) AS "W",
    CAST(count(*) FILTER (WHERE min IS NOT NULL AND NOT won) AS INTEGER) AS "L",
    sum(min) AS "MIN", CAST(sum(fga) AS INTEGER) AS "FGA", CAST(sum(fgm) AS INTEGER) AS fgm_total,
    CAST(sum(tov) AS INTEGER) AS "TOV", CAST(sum(pts) AS INTEGER) AS "PTS"
  FROM f GROUP BY player_id
)
SELECT "PLAYER_ID", "PLAYER_NAME", "TEAM_ABBREVIATION", "AGE", "GP", "W", "L",
  CASE WHEN ("GP") > 0 THEN CAST(ROUND(CAST(CAST((("W") / ("GP")) AS VARCHAR) AS DECIMAL(38,24)), 3) AS DOUBLE) END AS "W_PCT", "MIN", "FGA", CASE WHEN ("FGA") > 0 THEN CAST(ROUND(CAST(CAST(((fgm_total) / ("FGA")) AS VARCHAR) AS DECIMAL(38,24)), 3) AS DOUBLE) END AS "FG_PCT", "TOV", "PTS",
  CAST(rank() OVER (ORDER BY "GP" DESC NULLS LAST) AS INTEGER) AS "GP_RANK",
  CAST(rank() OVER (ORDER BY "TOV" ASC NULLS FIRST) AS INTEGER) AS "TOV_RANK",
  CAST(rank() OVER (ORDER BY "PTS" DESC NULLS LAST) AS INTEGER) AS "PTS_RANK"
FROM t
