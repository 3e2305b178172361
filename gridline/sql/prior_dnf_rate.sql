WITH {{season_results}}
SELECT race_id, result_seq, driver_id,
  avg(CASE WHEN finish_status IN ('running', 'completed') THEN 0.0 ELSE 1.0 END) OVER w AS prior_dnf_rate
FROM base
WINDOW w AS (PARTITION BY series_id, season, driver_id ORDER BY race_seq * 1000000 + result_seq
             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
