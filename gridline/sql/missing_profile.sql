WITH m AS (SELECT race_id, max(fetched_at) AS latest FROM race_results GROUP BY race_id),
d AS (SELECT r.* FROM race_results r JOIN m ON r.race_id = m.race_id AND r.fetched_at = m.latest),
x AS (SELECT coalesce(name, 'Unknown') AS race_name, UNNEST(results) AS r FROM d),
f AS (
  SELECT race_name, r.driver.id AS driver_id, r.driver.full_name AS driver_full_name, r.car.number AS car_number,
    r.car.team.name AS team, r.car.manufacturer.name AS manufacturer, r.start_position AS start_position,
    r.position AS finishing_position, r.status AS finish_status, r.laps_completed AS laps_completed,
    r.laps_led AS laps_led, r.avg_speed AS avg_speed, r.best_lap AS best_lap_number, r.driver_rating AS driver_rating,
    r.pit_stop_count AS pit_stop_count, r.points AS points, r.bonus_points AS bonus_points,
    r.penalty_points AS penalty_points, r.money AS money
  FROM x
),
n AS (SELECT count(*) AS total FROM f),
u AS (UNPIVOT (SELECT
    count(*) FILTER (WHERE race_name IS NULL) AS race_name, count(*) FILTER (WHERE driver_id IS NULL) AS driver_id,
    count(*) FILTER (WHERE driver_full_name IS NULL) AS driver_full_name, count(*) FILTER (WHERE car_number IS NULL) AS car_number,
    count(*) FILTER (WHERE team IS NULL) AS team, count(*) FILTER (WHERE manufacturer IS NULL) AS manufacturer,
    count(*) FILTER (WHERE start_position IS NULL) AS start_position,
    count(*) FILTER (WHERE finishing_position IS NULL) AS finishing_position,
    count(*) FILTER (WHERE finish_status IS NULL) AS finish_status, count(*) FILTER (WHERE laps_completed IS NULL) AS laps_completed,
    count(*) FILTER (WHERE laps_led IS NULL) AS laps_led, count(*) FILTER (WHERE avg_speed IS NULL) AS avg_speed,
    count(*) FILTER (WHERE best_lap_number IS NULL) AS best_lap_number, count(*) FILTER (WHERE driver_rating IS NULL) AS driver_rating,
    count(*) FILTER (WHERE pit_stop_count IS NULL) AS pit_stop_count, count(*) FILTER (WHERE points IS NULL) AS points,
    count(*) FILTER (WHERE bonus_points IS NULL) AS bonus_points, count(*) FILTER (WHERE penalty_points IS NULL) AS penalty_points,
    count(*) FILTER (WHERE money IS NULL) AS money
  FROM f) ON COLUMNS(*) INTO NAME column_name VALUE null_count),
r AS (SELECT column_name, null_count, row_number() OVER (ORDER BY null_count DESC, column_name ASC) AS rank FROM u)
SELECT CAST(rank AS INTEGER) AS rank, column_name, CAST(null_count AS BIGINT) AS null_count,
  CASE WHEN (SELECT total FROM n) > 0 THEN 100.0 * null_count / (SELECT total FROM n) ELSE 0.0 END AS null_pct
FROM r WHERE rank <= 15
