-- current rows that break box-score rules, with every broken rule
WITH @current_rows@,
checked AS (SELECT player_id, game_id, is_home, ingested_at, list_sort(list_distinct([CASE WHEN fg3m > fgm THEN 'fg3_gt_fg' END, CASE WHEN fg3m > fg3a THEN 'fg3_made_gt_att' END, CASE WHEN fgm > fga THEN 'fg_made_gt_att' END, CASE WHEN ftm > fta THEN 'ft_made_gt_att' END, CASE WHEN min < 0 OR min > 80 THEN 'minutes_range' END, CASE WHEN least(fgm, fga, fg3m, fg3a, ftm, fta, oreb, dreb, reb, ast, tov, stl, blk, blka, pf, pfd, pts, dd2, td3) < 0 THEN 'negative_count' END, CASE WHEN pts <> 2 * fgm + fg3m + ftm THEN 'pts_sum' END, CASE WHEN reb <> oreb + dreb THEN 'reb_sum' END])) AS reasons FROM current_rows)
SELECT * FROM checked WHERE len(reasons) > 0
