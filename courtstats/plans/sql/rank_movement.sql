-- per version, stored points-per-game rank against the previous version
WITH @ranked_totals@,
ids AS (SELECT DISTINCT extract_id AS v FROM ranked_totals),
valid AS (
  SELECT r.*, lead(extract_id) OVER (PARTITION BY player_id ORDER BY extract_id) AS next_e
  FROM ranked_totals r WHERE player_id IS NOT NULL
),
versions AS (
  SELECT ids.v AS version, valid.player_id, valid.pts_per_game_rank
  FROM valid JOIN ids ON ids.v >= valid.extract_id AND (valid.next_e IS NULL OR ids.v < valid.next_e)
),
pairs AS (SELECT v AS k, lag(v) OVER (ORDER BY v) AS prev_k FROM ids)
SELECT n.player_id, CAST(p.k AS BIGINT) AS extract_id, o.pts_per_game_rank AS old_rank, n.pts_per_game_rank AS new_rank,
  o.pts_per_game_rank - n.pts_per_game_rank AS rank_change
FROM pairs p
JOIN versions n ON n.version = p.k
JOIN versions o ON o.version = p.prev_k AND o.player_id = n.player_id
WHERE n.pts_per_game_rank IS NOT NULL AND o.pts_per_game_rank IS NOT NULL
