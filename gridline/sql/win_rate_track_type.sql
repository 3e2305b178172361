WITH {{finishers}}
SELECT race_id, result_seq,
  coalesce(avg(CASE WHEN finishing_position = 1 THEN 1.0 ELSE 0.0 END) OVER (PARTITION BY driver_full_name, track_type
    ORDER BY chrono_rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0.0) AS win_rate_track_type
FROM fin WHERE driver_full_name IS NOT NULL AND track_type IS NOT NULL
UNION ALL
SELECT race_id, result_seq, 0.0 FROM fin WHERE driver_full_name IS NULL OR track_type IS NULL
