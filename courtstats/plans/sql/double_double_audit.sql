-- rows whose double/triple-double flags disagree with the counts
WITH @current_rows@,
c AS (
  SELECT player_id, game_id, is_home, dd2, td3,
    (CASE WHEN pts >= 10 THEN 1 ELSE 0 END) + (CASE WHEN reb >= 10 THEN 1 ELSE 0 END) + (CASE WHEN ast >= 10 THEN 1 ELSE 0 END)
    + (CASE WHEN stl >= 10 THEN 1 ELSE 0 END) + (CASE WHEN blk >= 10 THEN 1 ELSE 0 END) AS big
  FROM current_rows
  WHERE pts IS NOT NULL AND reb IS NOT NULL AND ast IS NOT NULL AND stl IS NOT NULL AND blk IS NOT NULL AND dd2 IS NOT NULL AND td3 IS NOT NULL
)
SELECT player_id, game_id, is_home, dd2, CAST(CASE WHEN big >= 2 THEN 1 ELSE 0 END AS INTEGER) AS expected_dd2,
  td3, CAST(CASE WHEN big >= 3 THEN 1 ELSE 0 END AS INTEGER) AS expected_td3
FROM c WHERE dd2 <> (CASE WHEN big >= 2 THEN 1 ELSE 0 END) OR td3 <> (CASE WHEN big >= 3 THEN 1 ELSE 0 END)
