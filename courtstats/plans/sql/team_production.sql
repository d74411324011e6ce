-- production of each team's players and its leaders in points per game
WITH @player_stats@
SELECT s.team_id, any_value(t.team_name) AS team_name, any_value(t.conference) AS conference,
  count(*) AS players, CAST(sum(s.pts) AS BIGINT) AS pts,
  avg(s.pts_per_game) AS avg_pts_per_game, avg(s.reb_per_game) AS avg_reb_per_game, avg(s.ast_per_game) AS avg_ast_per_game,
  max(s.pts_per_game) AS top_pts_per_game,
  coalesce(list_sort(list(s.player_name) FILTER (WHERE s.player_name IS NOT NULL AND s.pts_per_game = s.top)), []) AS top_scorers
FROM (SELECT *, max(pts_per_game) OVER (PARTITION BY team_id) AS top FROM player_stats) s
LEFT JOIN teams t ON t.team_id = s.team_id
GROUP BY s.team_id
