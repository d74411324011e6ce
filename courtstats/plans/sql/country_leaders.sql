-- top 3 scorers by points per game within each country, ties kept
WITH @player_stats@, @player_metadata@,
j AS (
  SELECT m.country, s.player_id, s.player_name, s.pts_per_game
  FROM player_stats s JOIN player_metadata m ON s.player_id = m.player_id
  WHERE m.country IS NOT NULL AND s.pts_per_game IS NOT NULL
),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY country ORDER BY pts_per_game DESC) AS INTEGER) AS country_rank FROM j)
SELECT country, country_rank, player_id, player_name, pts_per_game FROM r WHERE country_rank <= 3
