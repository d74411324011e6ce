-- attribute changes between each profile extract and the player's previous one
WITH @profile_rows@
SELECT player_id, extract_id, 'team_name' AS attribute, CAST(prev_team_name AS VARCHAR) AS old_value, CAST(team_name AS VARCHAR) AS new_value FROM with_prev WHERE prev_extract IS NOT NULL AND team_name IS DISTINCT FROM prev_team_name
UNION ALL
SELECT player_id, extract_id, 'position' AS attribute, CAST(prev_position AS VARCHAR) AS old_value, CAST(position AS VARCHAR) AS new_value FROM with_prev WHERE prev_extract IS NOT NULL AND position IS DISTINCT FROM prev_position
UNION ALL
SELECT player_id, extract_id, 'height' AS attribute, CAST(prev_height AS VARCHAR) AS old_value, CAST(height AS VARCHAR) AS new_value FROM with_prev WHERE prev_extract IS NOT NULL AND height IS DISTINCT FROM prev_height
UNION ALL
SELECT player_id, extract_id, 'weight' AS attribute, CAST(prev_weight AS VARCHAR) AS old_value, CAST(weight AS VARCHAR) AS new_value FROM with_prev WHERE prev_extract IS NOT NULL AND weight IS DISTINCT FROM prev_weight
UNION ALL
SELECT player_id, extract_id, 'country' AS attribute, CAST(prev_country AS VARCHAR) AS old_value, CAST(country AS VARCHAR) AS new_value FROM with_prev WHERE prev_extract IS NOT NULL AND country IS DISTINCT FROM prev_country
