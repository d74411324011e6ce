@current_rows@,
sides AS (
  SELECT game_id, is_home, max(team_id) AS team_id, max(opponent_team_id) AS opponent_team_id,
    max(game_date) AS game_date, max(season) AS season, max(season_type) AS season_type, bool_or(won) AS won,
    CAST(sum(pts) AS BIGINT) AS pts,
    CAST(count(*) FILTER (WHERE player_id <> 39000000000 AND min IS NOT NULL) AS INTEGER) AS players
  FROM current_rows GROUP BY game_id, is_home
)
