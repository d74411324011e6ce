-- a team's margin with both of two teammates and with exactly one of them
WITH @sides@,
margins AS (
  SELECT s.game_id, s.is_home, s.season, s.team_id, coalesce(s.pts, 0) - coalesce(o.pts, 0) AS margin
  FROM sides s JOIN sides o ON o.game_id = s.game_id AND o.is_home <> s.is_home
  WHERE s.season_type = 'Regular Season' AND s.team_id IS NOT NULL
),
lineups AS (
  SELECT m.*, c.player_id FROM margins m JOIN current_rows c USING (game_id, is_home) WHERE c.min IS NOT NULL
),
pairs AS (
  SELECT DISTINCT a.season, a.team_id, a.player_id AS player_a, b.player_id AS player_b
  FROM lineups a JOIN lineups b ON a.game_id = b.game_id AND a.is_home = b.is_home AND a.player_id < b.player_id
),
played AS (
  SELECT p.*, l.game_id, l.is_home, l.margin, count(*) AS present
  FROM pairs p JOIN lineups l ON l.season = p.season AND l.team_id = p.team_id AND l.player_id IN (p.player_a, p.player_b)
  GROUP BY ALL
)
SELECT season, team_id, player_a, player_b,
  count(*) FILTER (WHERE present = 2) AS games_together, avg(margin) FILTER (WHERE present = 2) AS avg_margin_together,
  count(*) FILTER (WHERE present = 1) AS games_apart, avg(margin) FILTER (WHERE present = 1) AS avg_margin_apart
FROM played GROUP BY season, team_id, player_a, player_b
