-- Pearson correlation of every pair of curated rates
WITH @player_stats@
SELECT 'ast_per_game' AS metric_a, 'blk_per_game' AS metric_b, count(*) AS n,
    CASE WHEN count(*) >= 2 AND var_pop(ast_per_game) > 0 AND var_pop(blk_per_game) > 0 THEN covar_pop(ast_per_game, blk_per_game) / sqrt(var_pop(ast_per_game) * var_pop(blk_per_game)) END AS pearson
  FROM player_stats WHERE ast_per_game IS NOT NULL AND blk_per_game IS NOT NULL
UNION ALL
SELECT 'ast_per_game' AS metric_a, 'min_per_game' AS metric_b, count(*) AS n,
    CASE WHEN count(*) >= 2 AND var_pop(ast_per_game) > 0 AND var_pop(min_per_game) > 0 THEN covar_pop(ast_per_game, min_per_game) / sqrt(var_pop(ast_per_game) * var_pop(min_per_game)) END AS pearson
  FROM player_stats WHERE ast_per_game IS NOT NULL AND min_per_game IS NOT NULL
UNION ALL
SELECT 'ast_per_game' AS metric_a, 'pts_per_game' AS metric_b, count(*) AS n,
    CASE WHEN count(*) >= 2 AND var_pop(ast_per_game) > 0 AND var_pop(pts_per_game) > 0 THEN covar_pop(ast_per_game, pts_per_game) / sqrt(var_pop(ast_per_game) * var_pop(pts_per_game)) END AS pearson
  FROM player_stats WHERE ast_per_game IS NOT NULL AND pts_per_game IS NOT NULL
UNION ALL
SELECT 'ast_per_game' AS metric_a, 'pts_per_shot' AS metric_b, count(*) AS n,
    CASE WHEN count(*) >= 2 AND var_pop(ast_per_game) > 0 AND var_pop(pts_per_shot) > 0 THEN covar_pop(ast_per_game, pts_per_shot) / sqrt(var_pop(ast_per_game) * var_pop(pts_per_shot)) END AS pearson
  FROM player_stats WHERE ast_per_game IS NOT NULL AND pts_per_shot IS NOT NULL
UNION ALL
SELECT 'ast_per_game' AS metric_a, 'reb_per_game' AS metric_b, count(*) AS n,
    CASE WHEN count(*) >= 2 AND var_pop(ast_per_game) > 0 AND var_pop(reb_per_game) > 0 THEN covar_pop(ast_per_game, reb_per_game) / sqrt(var_pop(ast_per_game) * var_pop(reb_per_game)) END AS pearson
  FROM player_stats WHERE ast_per_game IS NOT NULL AND reb_per_game IS NOT NULL
UNION ALL
SELECT 'ast_per_game' AS metric_a, 'stl_per_game' AS metric_b, count(*) AS n,
    CASE WHEN count(*) >= 2 AND var_pop(ast_per_game) > 0 AND var_pop(stl_per_game) > 0 THEN covar_pop(ast_per_game, stl_per_game) / sqrt(var_pop(ast_per_game) * var_pop(stl_per_game)) END AS pearson
  FROM player_stats WHERE ast_per_game IS NOT NULL AND stl_per_game IS NOT NULL
UNION ALL
SELECT 'ast_per_game' AS metric_a, 'tov_per_game' AS metric_b, count(*) AS n,
    CASE WHEN count(*) >= 2 AND var_pop(ast_per_game) > 0 AND var_pop(tov_per_game) > 0 THEN covar_pop(ast_per_game, tov_per_game) / sqrt(var_pop(ast_per_game) * var_pop(tov_per_game)) END AS pearson
  FROM player_stats WHERE ast_per_game IS NOT NULL AND tov_per_game IS NOT NULL
UNION ALL
SELECT 'blk_per_game' AS metric_a, 'min_per_game' AS metric_b, count(*) AS n,
    CASE WHEN count(*) >= 2 AND var_pop(blk_per_game) > 0 AND var_pop(min_per_game) > 0 THEN covar_pop(blk_per_game, min_per_game) / sqrt(var_pop(blk_per_game) * var_pop(min_per_game)) END AS pearson
  FROM player_stats WHERE blk_per_game IS NOT NULL AND min_per_game IS NOT NULL
UNION ALL
SELECT 'blk_per_game' AS metric_a, 'pts_per_game' AS metric_b, count(*) AS n,
    CASE WHEN count(*) >= 2 AND var_pop(blk_per_game) > 0 AND var_pop(pts_per_game) > 0 THEN covar_pop(blk_per_game, pts_per_game) / sqrt(var_pop(blk_per_game) * var_pop(pts_per_game)) END AS pearson
  FROM player_stats WHERE blk_per_game IS NOT NULL AND pts_per_game IS NOT NULL
UNION ALL
SELECT 'blk_per_game' AS metric_a, 'pts_per_shot' AS metric_b, count(*) AS n,
    CASE WHEN count(*) >= 2 AND var_pop(blk_per_game) > 0 AND var_pop(pts_per_shot) > 0 THEN covar_pop(blk_per_game, pts_per_shot) / sqrt(var_pop(blk_per_game) * var_pop(pts_per_shot)) END AS pearson
  FROM player_stats WHERE blk_per_game IS NOT NULL AND pts_per_shot IS NOT NULL
UNION ALL
SELECT 'blk_per_game' AS metric_a, 'reb_per_game' AS metric_b, count(*) AS n,
    CASE WHEN count(*) >= 2 AND var_pop(blk_per_game) > 0 AND var_pop(reb_per_game) > 0 THEN covar_pop(blk_per_game, reb_per_game) / sqrt(var_pop(blk_per_game) * var_pop(reb_per_game)) END AS pearson
  FROM player_stats WHERE blk_per_game IS NOT NULL AND reb_per_game IS NOT NULL
UNION ALL
SELECT 'blk_per_game' AS metric_a, 'stl_per_game' AS metric_b, count(*) AS n,
    CASE WHEN count(*) >= 2 AND var_pop(blk_per_game) > 0 AND var_pop(stl_per_game) > 0 THEN covar_pop(blk_per_game, stl_per_game) / sqrt(var_pop(blk_per_game) * var_pop(stl_per_game)) END AS pearson
  FROM player_stats WHERE blk_per_game IS NOT NULL AND stl_per_game IS NOT NULL
UNION ALL
SELECT 'blk_per_game' AS metric_a, 'tov_per_game' AS metric_b, count(*) AS n,
    CASE WHEN count(*) >= 2 AND var_pop(blk_per_game) > 0 AND var_pop(tov_per_game) > 0 THEN covar_pop(blk_per_game, tov_per_game) / sqrt(var_pop(blk_per_game) * var_pop(tov_per_game)) END AS pearson
  FROM player_stats WHERE blk_per_game IS NOT NULL AND tov_per_game IS NOT NULL
UNION ALL
SELECT 'min_per_game' AS metric_a, 'pts_per_game' AS metric_b, count(*) AS n,
    CASE WHEN count(*) >= 2 AND var_pop(min_per_game) > 0 AND var_pop(pts_per_game) > 0 THEN covar_pop(min_per_game, pts_per_game) / sqrt(var_pop(min_per_game) * var_pop(pts_per_game)) END AS pearson
  FROM player_stats WHERE min_per_game IS NOT NULL AND pts_per_game IS NOT NULL
UNION ALL
SELECT 'min_per_game' AS metric_a, 'pts_per_shot' AS metric_b, count(*) AS n,
    CASE WHEN count(*) >= 2 AND var_pop(min_per_game) > 0 AND var_pop(pts_per_shot) > 0 THEN covar_pop(min_per_game, pts_per_shot) / sqrt(var_pop(min_per_game) * var_pop(pts_per_shot)) END AS pearson
  FROM player_stats WHERE min_per_game IS NOT NULL AND pts_per_shot IS NOT NULL
UNION ALL
SELECT 'min_per_game' AS metric_a, 'reb_per_game' AS metric_b, count(*) AS n,
    CASE WHEN count(*) >= 2 AND var_pop(min_per_game) > 0 AND var_pop(reb_per_game) > 0 THEN covar_pop(min_per_game, reb_per_game) / sqrt(var_pop(min_per_game) * var_pop(reb_per_game)) END AS pearson
  FROM player_stats WHERE min_per_game IS NOT NULL AND reb_per_game IS NOT NULL
UNION ALL
SELECT 'min_per_game' AS metric_a, 'stl_per_game' AS metric_b, count(*) AS n,
    CASE WHEN count(*) >= 2 AND var_pop(min_per_game) > 0 AND var_pop(stl_per_game) > 0 THEN covar_pop(min_per_game, stl_per_game) / sqrt(var_pop(min_per_game) * var_pop(stl_per_game)) END AS pearson
  FROM player_stats WHERE min_per_game IS NOT NULL AND stl_per_game IS NOT NULL
UNION ALL
SELECT 'min_per_game' AS metric_a, 'tov_per_game' AS metric_b, count(*) AS n,
    CASE WHEN count(*) >= 2 AND var_pop(min_per_game) > 0 AND var_pop(tov_per_game) > 0 THEN covar_pop(min_per_game, tov_per_game) / sqrt(var_pop(min_per_game) * var_pop(tov_per_game)) END AS pearson
  FROM player_stats WHERE min_per_game IS NOT NULL AND tov_per_game IS NOT NULL
UNION ALL
SELECT 'pts_per_game' AS metric_a, 'pts_per_shot' AS metric_b, count(*) AS n,
    CASE WHEN count(*) >= 2 AND var_pop(pts_per_game) > 0 AND var_pop(pts_per_shot) > 0 THEN covar_pop(pts_per_game, pts_per_shot) / sqrt(var_pop(pts_per_game) * var_pop(pts_per_shot)) END AS pearson
  FROM player_stats WHERE pts_per_game IS NOT NULL AND pts_per_shot IS NOT NULL
UNION ALL
SELECT 'pts_per_game' AS metric_a, 'reb_per_game' AS metric_b, count(*) AS n,
    CASE WHEN count(*) >= 2 AND var_pop(pts_per_game) > 0 AND var_pop(reb_per_game) > 0 THEN covar_pop(pts_per_game, reb_per_game) / sqrt(var_pop(pts_per_game) * var_pop(reb_per_game)) END AS pearson
  FROM player_stats WHERE pts_per_game IS NOT NULL AND reb_per_game IS NOT NULL
UNION ALL
SELECT 'pts_per_game' AS metric_a, 'stl_per_game' AS metric_b, count(*) AS n,
    CASE WHEN count(*) >= 2 AND var_pop(pts_per_game) > 0 AND var_pop(stl_per_game) > 0 THEN covar_pop(pts_per_game, stl_per_game) / sqrt(var_pop(pts_per_game) * var_pop(stl_per_game)) END AS pearson
  FROM player_stats WHERE pts_per_game IS NOT NULL AND stl_per_game IS NOT NULL
UNION ALL
SELECT 'pts_per_game' AS metric_a, 'tov_per_game' AS metric_b, count(*) AS n,
    CASE WHEN count(*) >= 2 AND var_pop(pts_per_game) > 0 AND var_pop(tov_per_game) > 0 THEN covar_pop(pts_per_game, tov_per_game) / sqrt(var_pop(pts_per_game) * var_pop(tov_per_game)) END AS pearson
  FROM player_stats WHERE pts_per_game IS NOT NULL AND tov_per_game IS NOT NULL
UNION ALL
SELECT 'pts_per_shot' AS metric_a, 'reb_per_game' AS metric_b, count(*) AS n,
    CASE WHEN count(*) >= 2 AND var_pop(pts_per_shot) > 0 AND var_pop(reb_per_game) > 0 THEN covar_pop(pts_per_shot, reb_per_game) / sqrt(var_pop(pts_per_shot) * var_pop(reb_per_game)) END AS pearson
  FROM player_stats WHERE pts_per_shot IS NOT NULL AND reb_per_game IS NOT NULL
UNION ALL
SELECT 'pts_per_shot' AS metric_a, 'stl_per_game' AS metric_b, count(*) AS n,
    CASE WHEN count(*) >= 2 AND var_pop(pts_per_shot) > 0 AND var_pop(stl_per_game) > 0 THEN covar_pop(pts_per_shot, stl_per_game) / sqrt(var_pop(pts_per_shot) * var_pop(stl_per_game)) END AS pearson
  FROM player_stats WHERE pts_per_shot IS NOT NULL AND stl_per_game IS NOT NULL
UNION ALL
SELECT 'pts_per_shot' AS metric_a, 'tov_per_game' AS metric_b, count(*) AS n,
    CASE WHEN count(*) >= 2 AND var_pop(pts_per_shot) > 0 AND var_pop(tov_per_game) > 0 THEN covar_pop(pts_per_shot, tov_per_game) / sqrt(var_pop(pts_per_shot) * var_pop(tov_per_game)) END AS pearson
  FROM player_stats WHERE pts_per_shot IS NOT NULL AND tov_per_game IS NOT NULL
UNION ALL
SELECT 'reb_per_game' AS metric_a, 'stl_per_game' AS metric_b, count(*) AS n,
    CASE WHEN count(*) >= 2 AND var_pop(reb_per_game) > 0 AND var_pop(stl_per_game) > 0 THEN covar_pop(reb_per_game, stl_per_game) / sqrt(var_pop(reb_per_game) * var_pop(stl_per_game)) END AS pearson
  FROM player_stats WHERE reb_per_game IS NOT NULL AND stl_per_game IS NOT NULL
UNION ALL
SELECT 'reb_per_game' AS metric_a, 'tov_per_game' AS metric_b, count(*) AS n,
    CASE WHEN count(*) >= 2 AND var_pop(reb_per_game) > 0 AND var_pop(tov_per_game) > 0 THEN covar_pop(reb_per_game, tov_per_game) / sqrt(var_pop(reb_per_game) * var_pop(tov_per_game)) END AS pearson
  FROM player_stats WHERE reb_per_game IS NOT NULL AND tov_per_game IS NOT NULL
UNION ALL
SELECT 'stl_per_game' AS metric_a, 'tov_per_game' AS metric_b, count(*) AS n,
    CASE WHEN count(*) >= 2 AND var_pop(stl_per_game) > 0 AND var_pop(tov_per_game) > 0 THEN covar_pop(stl_per_game, tov_per_game) / sqrt(var_pop(stl_per_game) * var_pop(tov_per_game)) END AS pearson
  FROM player_stats WHERE stl_per_game IS NOT NULL AND tov_per_game IS NOT NULL
