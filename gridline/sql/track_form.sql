WITH {{finishers}},
k AS (
  SELECT race_id, result_seq,
    avg(finishing_position) OVER w10 AS f10, avg(prior_avg_speed) OVER w10 AS s10,
    count(*) OVER wall AS n
  FROM fin WHERE driver_full_name IS NOT NULL AND track_name IS NOT NULL
  WINDOW w10 AS (PARTITION BY driver_full_name, track_name ORDER BY chrono_rank ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING),
         wall AS (PARTITION BY driver_full_name, track_name ORDER BY chrono_rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT race_id, result_seq,
  CASE WHEN n = 0 THEN 20.0 ELSE f10 END AS track_avg_finish_position,
  CASE WHEN n = 0 THEN 150.0 ELSE s10 END AS track_avg_speed,
  n AS track_races_history
FROM k
UNION ALL
SELECT race_id, result_seq, 20.0, 150.0, 0 FROM fin WHERE driver_full_name IS NULL OR track_name IS NULL
