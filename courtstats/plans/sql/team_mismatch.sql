-- players whose profile team differs from the team of their stats
WITH @player_stats@, @player_metadata@
SELECT s.player_id, s.player_name, t.team_name AS stats_team, m.team_name AS profile_team
FROM player_stats s JOIN player_metadata m ON s.player_id = m.player_id
JOIN teams t ON t.team_id = s.team_id
WHERE m.team_name IS NOT NULL AND t.team_name <> m.team_name
