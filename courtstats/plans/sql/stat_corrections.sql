-- every statistic that a later delivery of a player's game row changed
WITH cells AS (
  SELECT DISTINCT player_id, game_id, is_home, ingested_at, stat, value
  FROM (
    SELECT player_id, game_id, is_home, ingested_at,
      COLUMNS('^(min|fgm|fga|fg3m|fg3a|ftm|fta|oreb|dreb|reb|ast|tov|stl|blk|blka|pf|pfd|pts|plus_minus|nba_fantasy_pts|dd2|td3)$')::DOUBLE
    FROM game_log
  ) UNPIVOT INCLUDE NULLS (value FOR stat IN (COLUMNS(* EXCLUDE (player_id, game_id, is_home, ingested_at))))
)
SELECT player_id, game_id, is_home, ingested_at AS corrected_at, stat, before AS old_value, value AS new_value
FROM (
  SELECT *, lag(value) OVER w AS before, row_number() OVER w AS delivery
  FROM cells WINDOW w AS (PARTITION BY player_id, game_id, is_home, stat ORDER BY ingested_at)
)
WHERE delivery > 1 AND value IS DISTINCT FROM before
