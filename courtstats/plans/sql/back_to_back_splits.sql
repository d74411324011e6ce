-- scoring on the second night of back-to-backs against other games
WITH @current_rows@,
days AS (SELECT DISTINCT team_id, game_date FROM current_rows WHERE team_id IS NOT NULL),
p AS (
  SELECT c.*, EXISTS (SELECT 1 FROM days d WHERE d.team_id = c.team_id AND d.game_date = c.game_date - INTERVAL 1 DAY) AS back_to_back
  FROM current_rows c WHERE min IS NOT NULL AND player_id <> 39000000000 AND team_id IS NOT NULL
),
t AS (SELECT player_id, season, back_to_back, count(*) AS games, CAST(sum(pts) AS BIGINT) AS pts FROM p GROUP BY ALL)
SELECT *, CASE WHEN (games) > 0 THEN CAST(ROUND(CAST(CAST(((pts) / (games)) AS VARCHAR) AS DECIMAL(38,24)), 1) AS DOUBLE) END AS pts_per_game FROM t
