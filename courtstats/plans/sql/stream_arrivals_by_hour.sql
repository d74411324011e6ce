-- feed deliveries per hour of arrival
SELECT date_trunc('hour', ingested_at) AS window_start, count(*) AS deliveries, count(DISTINCT game_id) AS distinct_games,
  count(*) FILTER (WHERE (epoch_us(ingested_at) - epoch_us(CAST(game_date AS TIMESTAMP))) / 86400000000.0 > 2) AS late_deliveries
FROM game_log GROUP BY 1
