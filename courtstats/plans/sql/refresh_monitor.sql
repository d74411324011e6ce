-- every scheduled refresh with what landed that day and the days since the last landing
WITH landings AS (
  SELECT 'stats' AS dataset, CAST(landed_at AS DATE) AS day, extract_id FROM totals_extract
  UNION ALL
  SELECT 'profiles', CAST(landed_at AS DATE), extract_id FROM profile_extract
),
calendar AS (
  SELECT dataset, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS run_date
  FROM landings GROUP BY dataset
)
SELECT c.dataset, c.run_date,
  count(DISTINCT l.extract_id) FILTER (WHERE l.day = c.run_date) AS extracts,
  count(*) FILTER (WHERE l.day = c.run_date) AS landed_rows,
  max(l.day) AS last_landed,
  CAST(c.run_date - max(l.day) AS INTEGER) AS days_stale
FROM calendar c JOIN landings l ON l.dataset = c.dataset AND l.day <= c.run_date
WHERE month(c.run_date) NOT BETWEEN 5 AND 9 AND (c.dataset = 'stats' OR isodow(c.run_date) = 1)
GROUP BY c.dataset, c.run_date
