ex AS (SELECT race_id, UNNEST(entry_list) AS e, UNNEST(range(len(entry_list))) AS pos FROM entry_lists),
ent AS (
  SELECT race_id, e.driver.id AS driver_id, e.driver.full_name AS driver_full_name, e.car.number AS car_number,
    e.car.team.name AS team, e.car.manufacturer.name AS manufacturer, e.driver.points_eligible AS points_eligible,
    e.driver.in_chase AS in_chase
  FROM (SELECT *, row_number() OVER (PARTITION BY race_id, e.driver.id ORDER BY pos DESC) AS rn FROM ex
        WHERE e.driver.id IS NOT NULL) WHERE rn = 1
),
qx AS (SELECT race_id, UNNEST(results) AS q, UNNEST(range(len(results))) AS pos FROM qualifying_runs),
qual AS (
  SELECT race_id, q.driver.id AS driver_id, q.position AS qualifying_position, q.speed AS qualifying_speed
  FROM (SELECT *, row_number() OVER (PARTITION BY race_id, q.driver.id ORDER BY pos DESC) AS rn FROM qx
        WHERE q.driver.id IS NOT NULL) WHERE rn = 1
),
gx AS (SELECT race_id, UNNEST(starting_grid) AS g, UNNEST(range(len(starting_grid))) AS pos FROM starting_grids),
grid AS (
  SELECT race_id, g.driver.id AS driver_id, g.position AS grid_position, g.lap_time AS qualifying_lap_time
  FROM (SELECT *, row_number() OVER (PARTITION BY race_id, g.driver.id ORDER BY pos DESC) AS rn FROM gx
        WHERE g.driver.id IS NOT NULL) WHERE rn = 1
)
