WITH {{season_results}}
SELECT race_id, result_seq, driver_id,
  count(*) OVER w AS prior_races_count,
  avg(nullif(avg_speed, 0)) OVER w AS prior_avg_speed,
  avg(nullif(finishing_position, 0)) OVER w AS prior_avg_finish_position,
  avg(nullif(laps_completed, 0)) OVER w AS prior_avg_laps_completed,
  avg(nullif(pit_stop_count, 0)) OVER w AS prior_avg_pit_stops
FROM base
WINDOW w AS (PARTITION BY series_id, season, driver_id ORDER BY race_seq * 1000000 + result_seq
             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
