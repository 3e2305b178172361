WITH x AS (
  SELECT race_id, UNNEST(starting_grid) AS g, UNNEST(range(len(starting_grid))) AS pos FROM starting_grids
), k AS (
  SELECT *, row_number() OVER (PARTITION BY race_id, g.driver.id ORDER BY pos DESC) AS rn
  FROM x WHERE g.driver.id IS NOT NULL
)
SELECT race_id, g.driver.id AS driver_id, g.position AS grid_position, g.lap_time AS qualifying_lap_time,
  g.speed AS qualifying_lap_speed, g.status AS grid_status, g.car.number AS car_number
FROM k WHERE rn = 1
