-- every response decoded into the profile fields or a rejection status
WITH @decoded_responses@
SELECT request_id, requested_player_id, requested_at, status, n_records, "PLAYER_ID", "PLAYER_NAME", "TEAM_NAME",
  "POSITION", "HEIGHT", "WEIGHT", "COUNTRY", "BIRTHDATE", "DRAFT_YEAR", "DRAFT_NUMBER", "FROM_YEAR", "TO_YEAR"
FROM parsed
