WITH x AS (
  SELECT race_id, UNNEST(entry_list) AS e, UNNEST(range(len(entry_list))) AS pos FROM entry_lists
), k AS (
  SELECT *, row_number() OVER (PARTITION BY race_id, e.driver.id ORDER BY pos DESC) AS rn
  FROM x WHERE e.driver.id IS NOT NULL
)
SELECT race_id, e.driver.id AS driver_id, e.driver.first_name AS driver_first_name,
  e.driver.last_name AS driver_last_name, e.driver.full_name AS driver_full_name,
  e.driver.points_eligible AS points_eligible, e.driver.in_chase AS in_chase,
  e.car.id AS car_id, e.car.number AS car_number, e.car.sponsors AS sponsor, e.car.crew_chief AS crew_chief,
  e.car.manufacturer.name AS manufacturer, e.car.manufacturer.id AS manufacturer_id,
  e.car.owner.name AS owner, e.car.owner.id AS owner_id, e.car.team.name AS team, e.car.team.id AS team_id
FROM k WHERE rn = 1
