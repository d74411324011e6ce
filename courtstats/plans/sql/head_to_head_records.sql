-- record of every team against every opponent per season
WITH @sides@
SELECT season, team_id, opponent_team_id, CAST(count(*) AS INTEGER) AS games,
  CAST(count(*) FILTER (WHERE won) AS INTEGER) AS wins, CAST(count(*) FILTER (WHERE NOT won) AS INTEGER) AS losses
FROM sides WHERE team_id IS NOT NULL GROUP BY ALL
