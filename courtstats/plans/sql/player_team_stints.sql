-- each player's spells with each team within a season
WITH @current_rows@,
s AS (
  SELECT player_id, season, team_id, CAST(count(*) AS INTEGER) AS games, min(game_date) AS first_game_date, max(game_date) AS last_game_date
  FROM current_rows WHERE min IS NOT NULL AND player_id <> 39000000000 AND team_id IS NOT NULL GROUP BY ALL
)
SELECT *, CAST(count(*) OVER (PARTITION BY player_id, season) AS INTEGER) AS teams_in_season FROM s
