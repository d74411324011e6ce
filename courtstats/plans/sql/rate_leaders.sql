-- every player tied for the best value of each rate
WITH @player_stats@
SELECT 'pts_per_game' AS metric, player_id, player_name, pts_per_game AS value FROM player_stats WHERE pts_per_game = (SELECT max(pts_per_game) FROM player_stats)
  UNION ALL
  SELECT 'reb_per_game' AS metric, player_id, player_name, reb_per_game AS value FROM player_stats WHERE reb_per_game = (SELECT max(reb_per_game) FROM player_stats)
  UNION ALL
  SELECT 'ast_per_game' AS metric, player_id, player_name, ast_per_game AS value FROM player_stats WHERE ast_per_game = (SELECT max(ast_per_game) FROM player_stats)
  UNION ALL
  SELECT 'tov_per_game' AS metric, player_id, player_name, tov_per_game AS value FROM player_stats WHERE tov_per_game = (SELECT min(tov_per_game) FROM player_stats)
  UNION ALL
  SELECT 'stl_per_game' AS metric, player_id, player_name, stl_per_game AS value FROM player_stats WHERE stl_per_game = (SELECT max(stl_per_game) FROM player_stats)
  UNION ALL
  SELECT 'blk_per_game' AS metric, player_id, player_name, blk_per_game AS value FROM player_stats WHERE blk_per_game = (SELECT max(blk_per_game) FROM player_stats)
  UNION ALL
  SELECT 'min_per_game' AS metric, player_id, player_name, min_per_game AS value FROM player_stats WHERE min_per_game = (SELECT max(min_per_game) FROM player_stats)
  UNION ALL
  SELECT 'pts_per_shot' AS metric, player_id, player_name, pts_per_shot AS value FROM player_stats WHERE pts_per_shot = (SELECT max(pts_per_shot) FROM player_stats)
