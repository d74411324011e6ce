-- heights in centimetres
WITH @player_metadata@
SELECT extract_id, player_id, height, height_cm FROM clean_profiles
