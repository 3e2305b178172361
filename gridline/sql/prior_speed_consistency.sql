WITH {{season_results}}
SELECT race_id, result_seq, driver_id, stddev_pop(nullif(avg_speed, 0)) OVER w AS prior_speed_consistency
FROM base
WINDOW w AS (PARTITION BY series_id, season, driver_id ORDER BY race_seq * 1000000 + result_seq
             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
