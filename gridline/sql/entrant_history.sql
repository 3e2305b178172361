WITH r AS (SELECT * FROM entry_lists ORDER BY fetched_at DESC, race_id ASC LIMIT 1),
ids AS (SELECT DISTINCT e.driver.id AS driver_id FROM (SELECT UNNEST(entry_list) AS e FROM r) WHERE e.driver.id IS NOT NULL)
SELECT history_id, driver_id, driver_full_name, race_date, track_name, track_type, team, manufacturer,
  finishing_position, finish_status, avg_speed
FROM history_rows WHERE driver_id IN (SELECT driver_id FROM ids)
