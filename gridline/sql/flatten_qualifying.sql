WITH x AS (
  SELECT race_id, UNNEST(results) AS q, UNNEST(range(len(results))) AS pos FROM qualifying_runs
), k AS (
  SELECT *, row_number() OVER (PARTITION BY race_id, q.driver.id ORDER BY pos DESC) AS rn
  FROM x WHERE q.driver.id IS NOT NULL
)
SELECT race_id, q.driver.id AS driver_id, q.position AS qualifying_position, q.speed AS qualifying_speed,
  q.time AS qualifying_time
FROM k WHERE rn = 1
