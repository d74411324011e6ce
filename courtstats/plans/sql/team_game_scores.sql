-- one line per team per game
WITH @sides@
SELECT game_id, is_home, team_id, opponent_team_id, game_date, season, season_type, won, pts, players FROM sides
