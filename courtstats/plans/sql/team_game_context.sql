-- what is known of each side before tip-off, from the team's earlier games of the season
WITH @sides@,
own AS (SELECT * FROM sides WHERE team_id IS NOT NULL),
lineups AS (SELECT DISTINCT game_id, is_home, player_id FROM current_rows WHERE min IS NOT NULL),
form AS (
  SELECT s.game_id, s.is_home, s.team_id, s.game_date,
    max(e.game_date) AS last_date,
    count(e.game_id) FILTER (WHERE e.game_date >= s.game_date - 7) AS games_last_7_days,
    CAST(round(CAST(count(*) FILTER (WHERE e.won) AS DECIMAL(18, 9)) / nullif(count(e.game_id), 0) + 1e-12, 3) AS DOUBLE) AS prior_win_pct,
    arg_max({'game_id': e.game_id, 'is_home': e.is_home}, (e.game_date, e.game_id, e.is_home)) AS last
  FROM own s LEFT JOIN own e ON e.team_id = s.team_id AND e.season = s.season AND e.game_date < s.game_date
  GROUP BY ALL
)
SELECT f.game_id, f.is_home, f.team_id, f.game_date,
  CAST(f.game_date - f.last_date AS INTEGER) AS rest_days, f.games_last_7_days, f.prior_win_pct,
  CASE WHEN f.last_date IS NOT NULL THEN o.prior_win_pct END AS opponent_prior_win_pct,
  CASE WHEN f.last_date IS NOT NULL THEN (
    SELECT count(*) FROM lineups p
    WHERE p.game_id = f.last.game_id AND p.is_home = f.last.is_home
      AND p.player_id NOT IN (SELECT player_id FROM lineups q WHERE q.game_id = f.game_id AND q.is_home = f.is_home)
  ) END AS absent_players
FROM form f LEFT JOIN form o ON o.game_id = f.game_id AND o.is_home <> f.is_home
