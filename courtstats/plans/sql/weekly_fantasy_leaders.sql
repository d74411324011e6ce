-- each week's top 5 fantasy scorers, ties kept
WITH @current_rows@,
t AS (
  SELECT CAST(date_trunc('week', game_date) AS DATE) AS week, player_id, count(*) AS games,
    CAST(sum(CAST(nba_fantasy_pts AS DECIMAL(18,1))) AS DOUBLE) AS fantasy
  FROM current_rows WHERE min IS NOT NULL AND player_id <> 39000000000 GROUP BY ALL
),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY week ORDER BY fantasy DESC) AS INTEGER) AS week_rank FROM t WHERE fantasy IS NOT NULL)
SELECT week, week_rank, player_id, games, fantasy FROM r WHERE week_rank <= 5
