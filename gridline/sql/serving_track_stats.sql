WITH t AS (
  SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY race_date, history_id) AS rn
  FROM history_rows WHERE track_name = 'Kessler Valley Speedway'
), a AS (
  SELECT driver_id, avg(finishing_position) FILTER (WHERE rn <= 10) AS f, avg(avg_speed) FILTER (WHERE rn <= 10) AS s,
    count(*) AS n
  FROM t GROUP BY driver_id
), d AS (SELECT DISTINCT driver_id FROM history_rows)
SELECT d.driver_id,
  CASE WHEN n IS NULL THEN 20.0 ELSE f END AS track_avg_finish_position,
  CASE WHEN n IS NULL THEN 150.0 ELSE s END AS track_avg_speed,
  coalesce(n, 0) AS track_races_history
FROM d LEFT JOIN a ON d.driver_id = a.driver_id
