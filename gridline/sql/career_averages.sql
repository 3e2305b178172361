SELECT driver_id, avg(finishing_position) AS prior_avg_finish_position, avg(avg_speed) AS prior_avg_speed,
  count(*) AS rows
FROM history_rows GROUP BY driver_id
