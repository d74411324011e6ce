-- player counts and scoring by draft year
WITH @player_stats@, @player_metadata@
SELECT m.draft_year, count(*) AS players, avg(s.pts_per_game) AS avg_pts_per_game, max(s.pts_per_game) AS best_pts_per_game
FROM player_stats s JOIN player_metadata m ON s.player_id = m.player_id GROUP BY m.draft_year
