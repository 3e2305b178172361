WITH m AS (SELECT race_id, max(fetched_at) AS latest FROM race_results GROUP BY race_id),
d AS (SELECT r.* FROM race_results r JOIN m ON r.race_id = m.race_id AND r.fetched_at = m.latest),
x AS (SELECT race_id, coalesce(name, 'Unknown') AS race_name, UNNEST(results) AS r, UNNEST(range(len(results))) AS result_seq FROM d)
SELECT race_id, CAST(result_seq AS INTEGER) AS result_seq, race_name, r.driver.id AS driver_id,
  r.driver.full_name AS driver_full_name, r.car.number AS car_number, r.car.team.name AS team,
  r.car.manufacturer.name AS manufacturer, r.start_position AS start_position, r.position AS finishing_position,
  r.status AS finish_status, r.laps_completed AS laps_completed, r.laps_led AS laps_led, r.avg_speed AS avg_speed,
  r.best_lap AS best_lap_number, r.driver_rating AS driver_rating, r.pit_stop_count AS pit_stop_count,
  r.points AS points, r.bonus_points AS bonus_points, r.penalty_points AS penalty_points, r.money AS money
FROM x
