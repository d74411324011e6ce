current_rows AS (
  SELECT * FROM game_log
  QUALIFY row_number() OVER (PARTITION BY player_id, game_id, is_home ORDER BY ingested_at DESC) = 1
)
