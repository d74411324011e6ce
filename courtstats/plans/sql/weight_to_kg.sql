-- weights in kilograms
WITH @player_metadata@
SELECT extract_id, player_id, weight, weight_kg FROM clean_profiles
