-- deliveries more than 2 days after midnight of game day
SELECT DISTINCT player_id, game_id, is_home, game_date, ingested_at,
  (epoch_us(ingested_at) - epoch_us(CAST(game_date AS TIMESTAMP))) / 86400000000.0 AS delay_days
FROM game_log
WHERE (epoch_us(ingested_at) - epoch_us(CAST(game_date AS TIMESTAMP))) / 86400000000.0 > 2
