-- player_metadata after applying every profile extract in order
WITH @player_metadata@
SELECT player_id, player_name, team_name, position, height, height_cm, weight, country, birthdate, draft_year, draft_number, from_year, to_year, ingestion_date, weight_kg FROM player_metadata
