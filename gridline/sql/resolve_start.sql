WITH {{entrants}}
SELECT ent.race_id, ent.driver_id,
  CAST(coalesce(nullif(grid.grid_position, 0), nullif(qual.qualifying_position, 0), 20) AS DOUBLE) AS start_position
FROM ent LEFT JOIN grid ON ent.race_id = grid.race_id AND ent.driver_id = grid.driver_id
LEFT JOIN qual ON ent.race_id = qual.race_id AND ent.driver_id = qual.driver_id
