WITH {{split}},
lf AS (
  SELECT split, 'driver_full_name' AS column_name, coalesce(driver_full_name, 'nan') AS value FROM lab
  UNION ALL SELECT split, 'team', coalesce(team, 'nan') FROM lab
  UNION ALL SELECT split, 'track_name', coalesce(track_name, 'nan') FROM lab
  UNION ALL SELECT split, 'track_type', coalesce(track_type, 'nan') FROM lab
  UNION ALL SELECT split, 'manufacturer', coalesce(manufacturer, 'nan') FROM lab
),
seen AS (SELECT column_name, value, max(CASE WHEN split = 'train' THEN 1 ELSE 0 END) AS tr FROM lf GROUP BY ALL)
SELECT column_name, value,
  CAST(CASE WHEN tr = 1 THEN row_number() OVER (PARTITION BY column_name, tr ORDER BY value) - 1 ELSE -1 END AS INTEGER) AS code
FROM seen
