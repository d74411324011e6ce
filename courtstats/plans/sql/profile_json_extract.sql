-- the twelve profile fields of the first record of every usable response
WITH @decoded_responses@
SELECT request_id, "PLAYER_ID", "PLAYER_NAME", "TEAM_NAME", "POSITION", "HEIGHT", "WEIGHT", "COUNTRY", "BIRTHDATE",
  "DRAFT_YEAR", "DRAFT_NUMBER", "FROM_YEAR", "TO_YEAR"
FROM parsed WHERE status = 'ok'
