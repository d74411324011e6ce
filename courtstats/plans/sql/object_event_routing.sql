-- write events that start a curation, one row per event id from its earliest delivery
WITH @routed@
SELECT * FROM routed QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
