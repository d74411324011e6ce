-- current rows with a missing or unknown team or opponent
WITH @current_rows@,
r AS (
  SELECT player_id, game_id, is_home, team_id, opponent_team_id,
    CASE WHEN team_id IS NULL THEN 'team_missing'
         WHEN team_id NOT IN (SELECT team_id FROM teams) THEN 'team_unknown'
         WHEN opponent_team_id NOT IN (SELECT team_id FROM teams) THEN 'opponent_unknown' END AS reason
  FROM current_rows
)
SELECT * FROM r WHERE reason IS NOT NULL
