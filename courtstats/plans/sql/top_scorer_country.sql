-- players ranked first by points per game, each with the country of their profile
WITH @player_stats@, @player_metadata@,
leaders AS (
  SELECT player_id, player_name, pts_per_game
  FROM player_stats
  WHERE pts_per_game IS NOT NULL
  QUALIFY rank() OVER (ORDER BY pts_per_game DESC) = 1
),
countries AS (SELECT player_id, country FROM player_metadata WHERE player_id IS NOT NULL)
SELECT player_name, pts_per_game, country FROM leaders LEFT JOIN countries USING (player_id)
