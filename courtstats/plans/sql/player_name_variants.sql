-- players spelled more than one way, and spellings left after normalizing form
WITH s AS (SELECT player_id, player_name, count(*) AS n FROM game_log GROUP BY player_id, player_name),
norm AS (SELECT *, lower(regexp_replace(trim(nfc_normalize(player_name)), ' +', ' ', 'g')) AS normal FROM s)
SELECT player_id, CAST(count(*) AS INTEGER) AS raw_spellings, CAST(count(DISTINCT normal) AS INTEGER) AS normal_spellings,
  arg_min(player_name, (-n, player_name)) AS usual_name
FROM norm GROUP BY player_id HAVING count(*) > 1
