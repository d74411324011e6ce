typed_profiles AS (
  SELECT CAST(extract_id AS BIGINT) AS extract_id,
    TRY_CAST(regexp_extract(trim(PLAYER_ID), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS BIGINT) AS player_id,
    PLAYER_NAME AS player_name,
    TEAM_NAME AS team_name,
    POSITION AS position,
    HEIGHT AS height,
    TRY_CAST(regexp_extract(trim(WEIGHT), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS weight,
    COUNTRY AS country,
    BIRTHDATE AS birthdate,
    DRAFT_YEAR AS draft_year,
    DRAFT_NUMBER AS draft_number,
    TRY_CAST(regexp_extract(trim(FROM_YEAR), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS from_year,
    TRY_CAST(regexp_extract(trim(TO_YEAR), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) AS to_year
  FROM profile_extract
),
clean_profiles AS (
  SELECT DISTINCT extract_id, player_id, player_name, team_name, position, height,
    CASE WHEN regexp_matches(height, '^\s*\+?([0-9]+)\s*-\s*\+?([0-9]+)\s*$') THEN
      CAST(ROUND(CAST(CAST(((CAST(regexp_extract(height, '^\s*\+?([0-9]+)\s*-\s*\+?([0-9]+)\s*$', 1) AS DOUBLE) * 12 + CAST(regexp_extract(height, '^\s*\+?([0-9]+)\s*-\s*\+?([0-9]+)\s*$', 2) AS DOUBLE)) * 2.54) AS VARCHAR) AS DECIMAL(38,24)), 1) AS DOUBLE) END AS height_cm,
    weight, country,
    CASE WHEN regexp_matches(substr(birthdate, 1, 10), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN TRY_CAST(substr(birthdate, 1, 10) AS DATE) END AS birthdate,
    CASE WHEN draft_year = 'Undrafted' THEN NULL ELSE TRY_CAST(regexp_extract(trim(draft_year), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) END AS draft_year,
    CASE WHEN draft_number = 'Undrafted' THEN NULL ELSE TRY_CAST(regexp_extract(trim(draft_number), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) END AS draft_number,
    from_year, to_year, current_date AS ingestion_date,
    CAST(ROUND(CAST(CAST((weight * 0.453592) AS VARCHAR) AS DECIMAL(38,24)), 1) AS DOUBLE) AS weight_kg
  FROM typed_profiles
),
player_metadata AS (
  SELECT player_id, player_name, team_name, position, height, height_cm, weight, country, birthdate, draft_year, draft_number, from_year, to_year, ingestion_date, weight_kg FROM clean_profiles WHERE player_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY extract_id DESC) = 1
  UNION ALL
  SELECT player_id, player_name, team_name, position, height, height_cm, weight, country, birthdate, draft_year, draft_number, from_year, to_year, ingestion_date, weight_kg FROM clean_profiles WHERE player_id IS NULL
)
