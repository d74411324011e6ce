-- career highs in points, rebounds and assists with the first game reaching them
WITH @current_rows@,
p AS (SELECT * FROM current_rows WHERE min IS NOT NULL AND player_id <> 39000000000),
l AS (
  SELECT player_id, 'pts' AS stat, pts AS value, game_id, game_date FROM p WHERE pts IS NOT NULL
  UNION ALL SELECT player_id, 'reb', reb, game_id, game_date FROM p WHERE reb IS NOT NULL
  UNION ALL SELECT player_id, 'ast', ast, game_id, game_date FROM p WHERE ast IS NOT NULL
)
SELECT player_id, stat, CAST(value AS INTEGER) AS high, game_id, game_date FROM l
QUALIFY row_number() OVER (PARTITION BY player_id, stat ORDER BY value DESC, game_date, game_id) = 1
