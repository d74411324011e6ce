-- longest run of regular-season games with 20+ points per player and season
WITH @current_rows@,
p AS (
  SELECT player_id, season, game_id, game_date, coalesce(pts >= 20, false) AS hit,
    row_number() OVER (PARTITION BY player_id, season ORDER BY game_date, game_id) AS n
  FROM current_rows WHERE min IS NOT NULL AND season_type = 'Regular Season'
),
h AS (SELECT *, n - row_number() OVER (PARTITION BY player_id, season ORDER BY game_date, game_id) AS island FROM p WHERE hit),
runs AS (SELECT player_id, season, island, count(*) AS len, min(game_date) AS start_date, max(game_date) AS end_date FROM h GROUP BY ALL)
SELECT player_id, season, CAST(len AS INTEGER) AS longest, start_date, end_date FROM runs
QUALIFY row_number() OVER (PARTITION BY player_id, season ORDER BY len DESC, start_date) = 1
