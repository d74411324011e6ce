-- points scored and allowed per game per team, season and type
WITH @sides@,
j AS (
  SELECT s.team_id, s.season, s.season_type, s.pts,
    CASE WHEN o.game_id IS NULL THEN 0 ELSE o.pts END AS against
  FROM sides s LEFT JOIN sides o ON o.game_id = s.game_id AND o.is_home <> s.is_home
  WHERE s.team_id IS NOT NULL
),
t AS (SELECT team_id, season, season_type, CAST(count(*) AS INTEGER) AS games, CAST(sum(pts) AS BIGINT) AS pts_for,
      CAST(sum(against) AS BIGINT) AS pts_against FROM j GROUP BY ALL)
SELECT *, CASE WHEN (games) > 0 THEN CAST(ROUND(CAST(CAST(((pts_for) / (games)) AS VARCHAR) AS DECIMAL(38,24)), 2) AS DOUBLE) END AS pts_for_per_game, CASE WHEN (games) > 0 THEN CAST(ROUND(CAST(CAST(((pts_against) / (games)) AS VARCHAR) AS DECIMAL(38,24)), 2) AS DOUBLE) END AS pts_against_per_game FROM t
