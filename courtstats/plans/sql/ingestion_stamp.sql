-- the run date on every staged extract row
WITH @ranked_totals@
SELECT extract_id, player_id, ingestion_date FROM ranked_totals
