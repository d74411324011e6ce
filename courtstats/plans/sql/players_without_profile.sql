-- stats players that no profile row has
WITH @player_stats@, @player_metadata@
SELECT player_id, player_name FROM player_stats s
WHERE player_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM player_metadata m WHERE m.player_id = s.player_id)
