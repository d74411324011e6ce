-- each stats row with the player's profile, kept when there is none
WITH @player_stats@, @player_metadata@
SELECT s.player_id, s.player_name, s.team_abbreviation, m.player_name AS profile_name, m.team_name, m.position,
  m.country, m.height_cm, m.weight_kg, m.draft_year, s.pts_per_game
FROM player_stats s LEFT JOIN player_metadata m ON s.player_id = m.player_id
