-- the latest usable profile of every player of the season totals
WITH @decoded_responses@,
players AS (
  SELECT DISTINCT player_id FROM game_log
  WHERE season = '2024-25' AND season_type = 'Regular Season' AND game_date <= DATE '2025-03-01'
)
SELECT "PLAYER_ID", "PLAYER_NAME", "TEAM_NAME", "POSITION", "HEIGHT", "WEIGHT", "COUNTRY", "BIRTHDATE", "DRAFT_YEAR",
  "DRAFT_NUMBER", "FROM_YEAR", "TO_YEAR"
FROM parsed WHERE status = 'ok' AND requested_player_id IN (SELECT player_id FROM players)
QUALIFY row_number() OVER (PARTITION BY requested_player_id ORDER BY requested_at DESC, request_id DESC) = 1
