-- players and mean scoring by country and position
WITH @player_stats@, @player_metadata@,
scoring AS (
  SELECT country, "position", pts_per_game
  FROM player_metadata INNER JOIN player_stats USING (player_id)
)
SELECT country, "position", count(*) AS players, round(avg(pts_per_game), 2) AS mean_pts_per_game
FROM scoring GROUP BY ALL
