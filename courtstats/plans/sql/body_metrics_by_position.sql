-- height and weight profile of each listed position
WITH @player_metadata@
SELECT position, count(*) AS players, avg(height_cm) AS avg_height_cm, min(height_cm) AS min_height_cm,
  max(height_cm) AS max_height_cm, avg(weight_kg) AS avg_weight_kg
FROM player_metadata GROUP BY position
