-- rows without a player id by name, and the one player that each can be
WITH landed AS (
  SELECT 'stats' AS dataset, extract_id, PLAYER_ID, PLAYER_NAME,
    CAST((SELECT t FROM (SELECT t.* EXCLUDE (landed_at)) t) AS VARCHAR) AS content
  FROM totals_extract t
  UNION ALL
  SELECT 'profiles', extract_id, PLAYER_ID, PLAYER_NAME,
    CAST((SELECT p FROM (SELECT p.* EXCLUDE (landed_at)) p) AS VARCHAR)
  FROM profile_extract p
),
named AS (
  SELECT dataset, extract_id, content,
    TRY_CAST(regexp_extract(trim(PLAYER_ID), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS BIGINT) AS id,
    lower(regexp_replace(trim(nfc_normalize(PLAYER_NAME)), ' +', ' ', 'g')) AS name_form
  FROM landed
),
orphans AS (
  SELECT dataset, extract_id, name_form, count(*) AS landed_rows, count(DISTINCT content) AS different
  FROM named WHERE id IS NULL GROUP BY dataset, extract_id, name_form
),
candidates AS (
  SELECT name_form, count(DISTINCT id) AS candidates, min(id) AS found
  FROM named WHERE id IS NOT NULL AND name_form IS NOT NULL GROUP BY name_form
)
SELECT o.dataset, o.extract_id, o.name_form, o.landed_rows, coalesce(c.candidates, 0) AS candidates,
  CASE WHEN c.candidates = 1 AND different = 1 AND NOT EXISTS (
    FROM named n WHERE n.dataset = o.dataset AND n.extract_id = o.extract_id AND n.id = c.found
  ) THEN c.found END AS player_id
FROM orphans o LEFT JOIN candidates c USING (name_form)
