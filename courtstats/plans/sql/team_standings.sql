-- standings per team, season and type, ranked inside the conference
WITH @sides@,
r AS (
  SELECT team_id, season, season_type, CAST(count(*) AS INTEGER) AS games, CAST(count(*) FILTER (WHERE won) AS INTEGER) AS wins
  FROM sides WHERE team_id IS NOT NULL GROUP BY ALL
),
c AS (
  SELECT r.team_id, r.season, r.season_type, t.conference, r.games, r.wins, r.games - r.wins AS losses,
    CASE WHEN (r.games) > 0 THEN CAST(ROUND(CAST(CAST(((r.wins) / (r.games)) AS VARCHAR) AS DECIMAL(38,24)), 3) AS DOUBLE) END AS win_pct
  FROM r LEFT JOIN teams t ON t.team_id = r.team_id
)
SELECT *, CAST(rank() OVER (PARTITION BY season, season_type, conference ORDER BY win_pct DESC) AS INTEGER) AS conference_rank FROM c
