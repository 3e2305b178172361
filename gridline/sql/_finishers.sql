{{season_results}},
pr AS (
  SELECT *, avg(nullif(avg_speed, 0)) OVER (PARTITION BY series_id, season, driver_id ORDER BY race_seq * 1000000 + result_seq
             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_avg_speed,
    avg(nullif(finishing_position, 0)) OVER (PARTITION BY series_id, season, driver_id ORDER BY race_seq * 1000000 + result_seq
             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_avg_finish_position
  FROM base
),
fin AS (
  SELECT *, row_number() OVER (ORDER BY race_date ASC NULLS LAST, race_id, result_seq) AS chrono_rank,
    CAST(finishing_position = 1 AS INTEGER) AS target_winner, CAST(finishing_position <= 3 AS INTEGER) AS target_top3,
    CAST(finishing_position <= 5 AS INTEGER) AS target_top5, CAST(finishing_position <= 10 AS INTEGER) AS target_top10
  FROM pr
  WHERE (CASE WHEN finish_status IN ('running', 'completed') AND elapsed_time IS NOT NULL THEN elapsed_time ELSE 0 END) > 0
    AND finishing_position <= 40
)
