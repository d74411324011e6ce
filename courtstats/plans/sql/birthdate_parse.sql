-- birthdates from their first ten characters
WITH @player_metadata@
SELECT extract_id, player_id, birthdate FROM clean_profiles
