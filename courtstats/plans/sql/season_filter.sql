-- feed rows of the 2024-25 regular season up to 1 March 2025
SELECT * FROM game_log WHERE season = '2024-25' AND season_type = 'Regular Season' AND game_date <= DATE '2025-03-01'
