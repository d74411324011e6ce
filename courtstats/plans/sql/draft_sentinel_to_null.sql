-- draft fields with the Undrafted sentinel as NULL
WITH @player_metadata@
SELECT extract_id, player_id, draft_year, draft_number FROM clean_profiles
