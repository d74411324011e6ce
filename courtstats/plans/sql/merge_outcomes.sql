-- per applied extract: incoming, inserted, changed, unchanged, retained and resulting rows
WITH @ranked_totals@,
ids AS (SELECT DISTINCT extract_id AS v FROM ranked_totals),
pairs AS (SELECT v AS k, lag(v) OVER (ORDER BY v) AS prev_k FROM ids),
valid AS (
  SELECT r.*, CASE WHEN player_id IS NULL THEN NULL ELSE lead(extract_id) OVER (PARTITION BY player_id ORDER BY extract_id) END AS next_e
  FROM ranked_totals r
),
versions AS (
  SELECT ids.v AS version, valid.* FROM valid JOIN ids ON ids.v >= valid.extract_id AND (valid.next_e IS NULL OR ids.v < valid.next_e)
),
incoming AS (SELECT extract_id, count(*) AS n FROM ranked_totals GROUP BY extract_id),
matched AS (
  SELECT p.k, count(*) AS m, count(*) FILTER (WHERE i.player_id IS NOT DISTINCT FROM s.player_id AND i.player_name IS NOT DISTINCT FROM s.player_name AND i.nickname IS NOT DISTINCT FROM s.nickname AND i.team_id IS NOT DISTINCT FROM s.team_id AND i.team_abbreviation IS NOT DISTINCT FROM s.team_abbreviation AND i.age IS NOT DISTINCT FROM s.age AND i.gp IS NOT DISTINCT FROM s.gp AND i.w IS NOT DISTINCT FROM s.w AND i.l IS NOT DISTINCT FROM s.l AND i.w_pct IS NOT DISTINCT FROM s.w_pct AND i.min IS NOT DISTINCT FROM s.min AND i.fgm IS NOT DISTINCT FROM s.fgm AND i.fga IS NOT DISTINCT FROM s.fga AND i.fg_pct IS NOT DISTINCT FROM s.fg_pct AND i.fg3m IS NOT DISTINCT FROM s.fg3m AND i.fg3a IS NOT DISTINCT FROM s.fg3a AND i.fg3_pct IS NOT DISTINCT FROM s.fg3_pct AND i.ftm IS NOT DISTINCT FROM s.ftm AND i.fta IS NOT DISTINCT FROM s.fta AND i.ft_pct IS NOT DISTINCT FROM s.ft_pct AND i.oreb IS NOT DISTINCT FROM s.oreb AND i.dreb IS NOT DISTINCT FROM s.dreb AND i.reb IS NOT DISTINCT FROM s.reb AND i.ast IS NOT DISTINCT FROM s.ast AND i.tov IS NOT DISTINCT FROM s.tov AND i.stl IS NOT DISTINCT FROM s.stl AND i.blk IS NOT DISTINCT FROM s.blk AND i.blka IS NOT DISTINCT FROM s.blka AND i.pf IS NOT DISTINCT FROM s.pf AND i.pfd IS NOT DISTINCT FROM s.pfd AND i.pts IS NOT DISTINCT FROM s.pts AND i.plus_minus IS NOT DISTINCT FROM s.plus_minus AND i.nba_fantasy_pts IS NOT DISTINCT FROM s.nba_fantasy_pts AND i.dd2 IS NOT DISTINCT FROM s.dd2 AND i.td3 IS NOT DISTINCT FROM s.td3 AND i.gp_rank IS NOT DISTINCT FROM s.gp_rank AND i.w_rank IS NOT DISTINCT FROM s.w_rank AND i.l_rank IS NOT DISTINCT FROM s.l_rank AND i.w_pct_rank IS NOT DISTINCT FROM s.w_pct_rank AND i.min_rank IS NOT DISTINCT FROM s.min_rank AND i.fgm_rank IS NOT DISTINCT FROM s.fgm_rank AND i.fga_rank IS NOT DISTINCT FROM s.fga_rank AND i.fg_pct_rank IS NOT DISTINCT FROM s.fg_pct_rank AND i.fg3m_rank IS NOT DISTINCT FROM s.fg3m_rank AND i.fg3a_rank IS NOT DISTINCT FROM s.fg3a_rank AND i.fg3_pct_rank IS NOT DISTINCT FROM s.fg3_pct_rank AND i.ftm_rank IS NOT DISTINCT FROM s.ftm_rank AND i.fta_rank IS NOT DISTINCT FROM s.fta_rank AND i.ft_pct_rank IS NOT DISTINCT FROM s.ft_pct_rank AND i.oreb_rank IS NOT DISTINCT FROM s.oreb_rank AND i.dreb_rank IS NOT DISTINCT FROM s.dreb_rank AND i.reb_rank IS NOT DISTINCT FROM s.reb_rank AND i.ast_rank IS NOT DISTINCT FROM s.ast_rank AND i.tov_rank IS NOT DISTINCT FROM s.tov_rank AND i.stl_rank IS NOT DISTINCT FROM s.stl_rank AND i.blk_rank IS NOT DISTINCT FROM s.blk_rank AND i.blka_rank IS NOT DISTINCT FROM s.blka_rank AND i.pf_rank IS NOT DISTINCT FROM s.pf_rank AND i.pfd_rank IS NOT DISTINCT FROM s.pfd_rank AND i.pts_rank IS NOT DISTINCT FROM s.pts_rank AND i.plus_minus_rank IS NOT DISTINCT FROM s.plus_minus_rank AND i.nba_fantasy_pts_rank IS NOT DISTINCT FROM s.nba_fantasy_pts_rank AND i.dd2_rank IS NOT DISTINCT FROM s.dd2_rank AND i.td3_rank IS NOT DISTINCT FROM s.td3_rank) AS u
  FROM pairs p JOIN ranked_totals i ON i.extract_id = p.k
  JOIN versions s ON s.version = p.prev_k AND s.player_id = i.player_id
  GROUP BY p.k
),
prev_size AS (SELECT p.k, count(s.version) AS n FROM pairs p LEFT JOIN versions s ON s.version = p.prev_k GROUP BY p.k),
after_size AS (SELECT version AS k, count(*) AS n FROM versions GROUP BY version)
SELECT CAST(p.k AS BIGINT) AS extract_id, CAST(i.n AS BIGINT) AS incoming,
  CAST(i.n - coalesce(m.m, 0) AS BIGINT) AS inserted,
  CAST(coalesce(m.m, 0) - coalesce(m.u, 0) AS BIGINT) AS changed,
  CAST(coalesce(m.u, 0) AS BIGINT) AS unchanged,
  CAST(ps.n - coalesce(m.m, 0) AS BIGINT) AS retained,
  CAST(a.n AS BIGINT) AS rows_after
FROM pairs p JOIN incoming i ON i.extract_id = p.k LEFT JOIN matched m ON m.k = p.k
JOIN prev_size ps ON ps.k = p.k JOIN after_size a ON a.k = p.k
