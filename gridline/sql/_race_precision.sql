{{stand_in}},
lf AS (
  SELECT s.race_id, s.track_type, s.driver_id, s.result_seq, c.target, c.method,
    CASE c.target || '_' || c.method
      WHEN 'winner_absolute' THEN prob_winner_absolute WHEN 'top3_absolute' THEN prob_top3_absolute
      WHEN 'top5_absolute' THEN prob_top5_absolute WHEN 'top10_absolute' THEN prob_top10_absolute
      WHEN 'winner_relative' THEN prob_winner_relative WHEN 'top3_relative' THEN prob_top3_relative
      WHEN 'top5_relative' THEN prob_top5_relative ELSE prob_top10_relative END AS prob,
    CASE c.target WHEN 'winner' THEN target_winner WHEN 'top3' THEN target_top3
      WHEN 'top5' THEN target_top5 ELSE target_top10 END AS y
  FROM sc s CROSS JOIN (VALUES ('winner', 'absolute'), ('top3', 'absolute'), ('top5', 'absolute'), ('top10', 'absolute'),
    ('winner', 'relative'), ('top3', 'relative'), ('top5', 'relative'), ('top10', 'relative')) AS c(target, method)
  WHERE s.split = 'test'
),
rp0 AS (
  SELECT *, sum(y) OVER (PARTITION BY race_id, target, method) AS k,
    row_number() OVER (PARTITION BY race_id, target, method ORDER BY prob DESC NULLS LAST, driver_id ASC NULLS LAST, result_seq) AS rn
  FROM lf
),
rp AS (
  SELECT race_id, any_value(track_type) AS track_type, target, method, CAST(max(k) AS BIGINT) AS actual_count,
    CAST(max(k) AS BIGINT) AS predicted_count, count(*) FILTER (WHERE rn <= k AND y = 1) AS correct,
    count(*) FILTER (WHERE rn <= k AND y = 1) / max(k) AS precision,
    coalesce(avg(prob) FILTER (WHERE rn <= k AND y = 1), 0.0) AS avg_prob_correct
  FROM rp0 GROUP BY race_id, target, method HAVING max(k) > 0
)
