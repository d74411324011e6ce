-- distinct players of the filtered season
SELECT DISTINCT player_id FROM game_log WHERE season = '2024-25' AND season_type = 'Regular Season' AND game_date <= DATE '2025-03-01'
