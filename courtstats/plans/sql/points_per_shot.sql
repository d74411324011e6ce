-- points per shot of every staged extract row
WITH @ranked_totals@
SELECT extract_id, player_id, pts, fga, pts_per_shot FROM ranked_totals
