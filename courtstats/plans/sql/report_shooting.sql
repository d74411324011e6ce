-- shooting volume and accuracy, players with attempts >= 0
WITH @player_stats@
SELECT player_id, player_name, fgm, fga, fg_pct, fg3m, fg3a, fg3_pct, ftm, fta, ft_pct
FROM player_stats WHERE fga IS NOT NULL AND fga >= 0
