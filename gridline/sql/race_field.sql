WITH {{entrants}},
r AS (SELECT race_id FROM entry_lists ORDER BY fetched_at DESC, race_id ASC LIMIT 1),
has_grid AS (SELECT count(*) > 0 AS g FROM starting_grids WHERE race_id IN (SELECT race_id FROM r))
SELECT ent.race_id, ent.driver_id, ent.driver_full_name, ent.car_number, ent.team, ent.manufacturer,
  qual.qualifying_position, qual.qualifying_speed,
  CASE WHEN (SELECT g FROM has_grid) THEN grid.grid_position ELSE qual.qualifying_position END AS grid_position,
  CASE WHEN (SELECT g FROM has_grid) THEN grid.qualifying_lap_time END AS qualifying_lap_time,
  ent.points_eligible, ent.in_chase
FROM ent LEFT JOIN grid ON ent.race_id = grid.race_id AND ent.driver_id = grid.driver_id
LEFT JOIN qual ON ent.race_id = qual.race_id AND ent.driver_id = qual.driver_id
WHERE ent.race_id IN (SELECT race_id FROM r)
