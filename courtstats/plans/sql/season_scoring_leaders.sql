-- best points per game of each season and type (min 10 games), ties kept
WITH @current_rows@,
t AS (SELECT player_id, season, season_type, count(*) AS games, sum(pts) AS p
      FROM current_rows WHERE min IS NOT NULL AND player_id <> 39000000000 GROUP BY ALL),
q AS (SELECT season, season_type, player_id, games, CASE WHEN (games) > 0 THEN CAST(ROUND(CAST(CAST(((p) / (games)) AS VARCHAR) AS DECIMAL(38,24)), 1) AS DOUBLE) END AS ppg FROM t WHERE games >= 10)
SELECT season, season_type, player_id, games, ppg FROM q
WHERE ppg = (SELECT max(ppg) FROM q q2 WHERE q2.season = q.season AND q2.season_type = q.season_type)
