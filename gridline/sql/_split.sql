{{finishers}},
races AS (SELECT DISTINCT race_id, race_date FROM fin),
ro AS (
  SELECT race_id, race_date, row_number() OVER (ORDER BY race_date ASC NULLS LAST, race_id) AS race_order,
    count(*) OVER () AS n_races
  FROM races
),
sp AS (
  SELECT race_id, race_date, race_order,
    CASE WHEN race_order <= floor(n_races * 0.8) THEN 'train' ELSE 'test' END AS split
  FROM ro
),
lab AS (SELECT fin.*, sp.split, sp.race_order FROM fin JOIN sp ON fin.race_id = sp.race_id)
