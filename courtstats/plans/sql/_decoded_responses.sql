decoded AS (
  SELECT *,
    CASE WHEN http_status <> 200 THEN 'http_error'
         WHEN payload IS NULL OR NOT json_valid(payload) OR json_type(payload) <> 'OBJECT' THEN 'bad_json'
         WHEN json_type(payload, '$.CommonPlayerInfo') IS DISTINCT FROM 'ARRAY' THEN 'no_result_set'
         WHEN json_array_length(payload, '$.CommonPlayerInfo') = 0 THEN 'empty_result'
         ELSE 'ok' END AS status
  FROM profile_responses
),
parsed AS (
  SELECT request_id, player_id AS requested_player_id, requested_at, status,
    CASE WHEN status = 'ok' THEN CAST(json_array_length(payload, '$.CommonPlayerInfo') AS INTEGER) END AS n_records,
    CASE WHEN status = 'ok' THEN TRY_CAST(regexp_extract(trim(json_extract_string(payload, '$.CommonPlayerInfo[0].PERSON_ID')), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS BIGINT) END AS "PLAYER_ID",
    CASE WHEN status = 'ok' THEN json_extract_string(payload, '$.CommonPlayerInfo[0].DISPLAY_FIRST_LAST') END AS "PLAYER_NAME",
    CASE WHEN status = 'ok' THEN json_extract_string(payload, '$.CommonPlayerInfo[0].TEAM_NAME') END AS "TEAM_NAME",
    CASE WHEN status = 'ok' THEN json_extract_string(payload, '$.CommonPlayerInfo[0].POSITION') END AS "POSITION",
    CASE WHEN status = 'ok' THEN json_extract_string(payload, '$.CommonPlayerInfo[0].HEIGHT') END AS "HEIGHT",
    CASE WHEN status = 'ok' THEN json_extract_string(payload, '$.CommonPlayerInfo[0].WEIGHT') END AS "WEIGHT",
    CASE WHEN status = 'ok' THEN json_extract_string(payload, '$.CommonPlayerInfo[0].COUNTRY') END AS "COUNTRY",
    CASE WHEN status = 'ok' THEN json_extract_string(payload, '$.CommonPlayerInfo[0].BIRTHDATE') END AS "BIRTHDATE",
    CASE WHEN status = 'ok' THEN json_extract_string(payload, '$.CommonPlayerInfo[0].DRAFT_YEAR') END AS "DRAFT_YEAR",
    CASE WHEN status = 'ok' THEN json_extract_string(payload, '$.CommonPlayerInfo[0].DRAFT_NUMBER') END AS "DRAFT_NUMBER",
    CASE WHEN status = 'ok' THEN TRY_CAST(regexp_extract(trim(json_extract_string(payload, '$.CommonPlayerInfo[0].FROM_YEAR')), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) END AS "FROM_YEAR",
    CASE WHEN status = 'ok' THEN TRY_CAST(regexp_extract(trim(json_extract_string(payload, '$.CommonPlayerInfo[0].TO_YEAR')), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) END AS "TO_YEAR"
  FROM decoded
)
