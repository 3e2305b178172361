SELECT driver_id,
  coalesce(count(*) FILTER (WHERE track_type = 'Short Track' AND finishing_position = 1)
    / nullif(count(*) FILTER (WHERE track_type = 'Short Track'), 0), 0.0) AS win_rate_track_type
FROM history_rows GROUP BY driver_id
