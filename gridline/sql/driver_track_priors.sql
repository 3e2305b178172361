WITH {{season_results}}
SELECT race_id, result_seq, driver_id, track_id,
  count(*) OVER w AS track_races_history,
  avg(nullif(avg_speed, 0)) OVER w AS track_avg_speed,
  avg(nullif(finishing_position, 0)) OVER w AS track_avg_finish_position
FROM base
WINDOW w AS (PARTITION BY series_id, season, driver_id, track_id ORDER BY race_seq * 1000000 + result_seq
             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
