-- the final version's top scorer by points, looked up by exact name
WITH @player_stats@,
wanted AS (SELECT player_name FROM player_stats WHERE pts IS NOT NULL ORDER BY pts DESC, player_id LIMIT 1)
SELECT player_id, player_name, pts FROM player_stats WHERE player_name = (SELECT player_name FROM wanted)
