profile_rows AS (
  SELECT DISTINCT TRY_CAST(regexp_extract(trim("PLAYER_ID"), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS BIGINT) AS player_id, CAST(extract_id AS BIGINT) AS extract_id,
    "TEAM_NAME" AS team_name, "POSITION" AS position, "HEIGHT" AS height,
    TRY_CAST(regexp_extract(trim("WEIGHT"), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS weight, "COUNTRY" AS country,
    "PLAYER_NAME", "BIRTHDATE", "DRAFT_YEAR", "DRAFT_NUMBER", "FROM_YEAR", "TO_YEAR"
  FROM profile_extract
),
tracked AS (
  SELECT player_id, extract_id, team_name, position, height, weight, country FROM profile_rows WHERE player_id IS NOT NULL
),
with_prev AS (
  SELECT *, lag(team_name) OVER w AS prev_team_name, lag(position) OVER w AS prev_position, lag(height) OVER w AS prev_height, lag(weight) OVER w AS prev_weight, lag(country) OVER w AS prev_country, lag(extract_id) OVER w AS prev_extract
  FROM tracked WINDOW w AS (PARTITION BY player_id ORDER BY extract_id)
)
