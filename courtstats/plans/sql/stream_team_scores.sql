-- the streamed team scores per side equal the batch sides
WITH @sides@
SELECT game_id, is_home, team_id, game_date, pts FROM sides
