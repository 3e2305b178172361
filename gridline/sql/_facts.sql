{{season_results}},
fx AS (
  SELECT race_id, UNNEST(results) AS r, UNNEST(range(len(results))) AS result_seq FROM d
),
cinfo AS (SELECT c.race.id AS race_id, c.race.number AS race_number, c.race.distance AS track_distance_miles,
  c.race.laps AS track_laps FROM cx),
qx AS (SELECT race_id, UNNEST(results) AS q, UNNEST(range(len(results))) AS pos FROM qualifying_runs),
qual AS (SELECT race_id, q.driver.id AS driver_id, q.position AS qualifying_position
  FROM (SELECT *, row_number() OVER (PARTITION BY race_id, q.driver.id ORDER BY pos DESC) AS rn FROM qx
        WHERE q.driver.id IS NOT NULL) WHERE rn = 1),
gx AS (SELECT race_id, UNNEST(starting_grid) AS g, UNNEST(range(len(starting_grid))) AS pos FROM starting_grids),
grid AS (SELECT race_id, g.driver.id AS driver_id, g.position AS grid_position
  FROM (SELECT *, row_number() OVER (PARTITION BY race_id, g.driver.id ORDER BY pos DESC) AS rn FROM gx
        WHERE g.driver.id IS NOT NULL) WHERE rn = 1),
ex AS (SELECT race_id, UNNEST(entry_list) AS e, UNNEST(range(len(entry_list))) AS pos FROM entry_lists),
ent AS (SELECT race_id, e.driver.id AS driver_id, e.driver.points_eligible AS points_eligible
  FROM (SELECT *, row_number() OVER (PARTITION BY race_id, e.driver.id ORDER BY pos DESC) AS rn FROM ex
        WHERE e.driver.id IS NOT NULL) WHERE rn = 1),
facts AS (
  SELECT b.*, ci.race_number, ci.track_distance_miles, ci.track_laps, qual.qualifying_position, grid.grid_position,
    ent.points_eligible,
    CASE WHEN b.finish_status IN ('running', 'completed') AND b.elapsed_time IS NOT NULL THEN b.elapsed_time ELSE 0.0 END
      AS elapsed_time_seconds
  FROM base b JOIN cinfo ci ON b.race_id = ci.race_id
  LEFT JOIN qual ON b.race_id = qual.race_id AND b.driver_id = qual.driver_id
  LEFT JOIN grid ON b.race_id = grid.race_id AND b.driver_id = grid.driver_id
  LEFT JOIN ent ON b.race_id = ent.race_id AND b.driver_id = ent.driver_id
)
