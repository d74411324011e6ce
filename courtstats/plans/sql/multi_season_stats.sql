-- stats of all seasons after applying every totals extract in order, with the extract that last changed each row
WITH @ranked_totals@,
scoped AS (
  SELECT r.extract_id, e.season, e.season_type, r.player_id, r.player_name, r.gp, r.pts, r.pts_per_game, r.pts_per_game_rank, r.figures
  FROM (SELECT *, row(*COLUMNS(* EXCLUDE (extract_id, ingestion_date))) AS figures FROM ranked_totals) r
  JOIN (SELECT DISTINCT extract_id, season, season_type FROM totals_extract) e USING (extract_id)
),
changes AS (
  SELECT *, lag(figures) OVER (PARTITION BY season, season_type, player_id ORDER BY extract_id) AS before
  FROM scoped WHERE player_id IS NOT NULL
)
SELECT season, season_type, player_id, player_name, gp, pts, pts_per_game, pts_per_game_rank, extract_id AS last_changed_extract
FROM changes WHERE figures IS DISTINCT FROM before
QUALIFY row_number() OVER (PARTITION BY season, season_type, player_id ORDER BY extract_id DESC) = 1
UNION ALL
SELECT season, season_type, player_id, player_name, gp, pts, pts_per_game, pts_per_game_rank, extract_id
FROM scoped WHERE player_id IS NULL
