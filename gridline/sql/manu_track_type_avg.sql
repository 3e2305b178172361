WITH {{finishers}}
SELECT race_id, result_seq, manufacturer, track_type,
  coalesce(avg(finishing_position) OVER (PARTITION BY manufacturer, track_type ORDER BY chrono_rank
    ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING), 20.0) AS manu_track_type_avg
FROM fin WHERE manufacturer IS NOT NULL AND track_type IS NOT NULL
UNION ALL
SELECT race_id, result_seq, manufacturer, track_type, 20.0 FROM fin WHERE manufacturer IS NULL OR track_type IS NULL
