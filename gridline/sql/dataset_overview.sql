WITH {{facts}}
SELECT count(*) AS rows, list_sort(list(DISTINCT season) FILTER (WHERE season IS NOT NULL)) AS seasons,
  count(DISTINCT race_id) AS races, count(DISTINCT race_number) * count(DISTINCT season) AS races_estimate,
  count(DISTINCT driver_full_name) AS drivers,
  count(*) FILTER (WHERE elapsed_time_seconds > 0 AND finishing_position <= 40) AS finisher_rows
FROM facts
