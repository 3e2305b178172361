WITH {{stand_in}},
first_races AS (SELECT DISTINCT race_id, race_order FROM sc WHERE split = 'test' ORDER BY race_order LIMIT 3),
r AS (
  SELECT sc.*, row_number() OVER (PARTITION BY sc.race_id ORDER BY prob_top5_absolute DESC, driver_id ASC NULLS LAST, result_seq) AS row_rank
  FROM sc JOIN first_races f ON sc.race_id = f.race_id WHERE split = 'test'
)
SELECT race_id, substring(race_id, 1, 8) AS display_race, CAST(row_rank AS INTEGER) AS row_rank,
  substring(driver_full_name, 1, 24) AS driver_full_name, coalesce(start_position, 0) AS start_position,
  finishing_position, prob_top5_absolute, CASE WHEN finishing_position <= 5 THEN 'YES' ELSE 'NO' END AS actual_top5
FROM r WHERE row_rank <= 10
