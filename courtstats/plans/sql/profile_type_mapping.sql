-- every landed profile row typed by the 12-column mapping
WITH @player_metadata@
SELECT * FROM typed_profiles
