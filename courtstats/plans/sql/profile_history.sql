-- versions of each player's tracked profile attributes
WITH @profile_rows@,
starts AS (
  SELECT *, sum(CASE WHEN prev_extract IS NULL OR team_name IS DISTINCT FROM prev_team_name OR position IS DISTINCT FROM prev_position OR height IS DISTINCT FROM prev_height OR weight IS DISTINCT FROM prev_weight OR country IS DISTINCT FROM prev_country THEN 1 ELSE 0 END)
    OVER (PARTITION BY player_id ORDER BY extract_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version
  FROM with_prev
),
versions AS (
  SELECT player_id, version, any_value(team_name) AS team_name, any_value(position) AS position, any_value(height) AS height,
    any_value(weight) AS weight, any_value(country) AS country,
    min(extract_id) AS valid_from_extract, max(extract_id) AS valid_to_extract
  FROM starts GROUP BY player_id, version
)
SELECT player_id, team_name, position, height, weight, country, valid_from_extract, valid_to_extract,
  version = max(version) OVER (PARTITION BY player_id) AS is_current
FROM versions
