WITH gx AS (
  SELECT race_id, UNNEST(starting_grid) AS g, UNNEST(range(len(starting_grid))) AS pos FROM starting_grids
), gk AS (
  SELECT *, row_number() OVER (PARTITION BY race_id, g.driver.id ORDER BY pos DESC) AS rn
  FROM gx WHERE g.driver.id IS NOT NULL
), qx AS (
  SELECT race_id, UNNEST(results) AS q, UNNEST(range(len(results))) AS pos FROM qualifying_runs
  WHERE race_id NOT IN (SELECT race_id FROM starting_grids)
), qk AS (
  SELECT *, row_number() OVER (PARTITION BY race_id, q.driver.id ORDER BY pos DESC) AS rn
  FROM qx WHERE q.driver.id IS NOT NULL
)
SELECT race_id, g.driver.id AS driver_id, g.position AS grid_position, g.lap_time AS qualifying_lap_time,
  false AS from_qualifying FROM gk WHERE rn = 1
UNION ALL
SELECT race_id, q.driver.id, q.position, CAST(NULL AS DOUBLE), true FROM qk WHERE rn = 1
