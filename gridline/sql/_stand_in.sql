{{split}},
si AS (
  SELECT *, coalesce(prior_avg_finish_position, 20.0) AS pred,
    coalesce(CASE WHEN start_position <> 0 THEN CAST(start_position AS DOUBLE) END, 20.0) AS start,
    CAST(CASE track_type WHEN 'Short Track' THEN 0.3 WHEN 'Road Course' THEN 0.6 WHEN 'Superspeedway' THEN 0.4 ELSE 0.4 END AS DOUBLE) AS rw,
    CAST(CASE track_type WHEN 'Short Track' THEN 0.55 WHEN 'Road Course' THEN 0.55 WHEN 'Superspeedway' THEN 0.6 ELSE 0.5 END AS DOUBLE) AS r5
  FROM lab
),
bl AS (
  SELECT *, least(greatest(rw * pred + (1.0::DOUBLE - rw) * start, 1.0::DOUBLE), 40.0::DOUBLE) AS winner_blend,
    least(greatest(r5 * pred + (1.0::DOUBLE - r5) * start, 1.0::DOUBLE), 40.0::DOUBLE) AS top5_blend
  FROM si
),
pa AS (
  SELECT *, 100.0 / (1 + exp(0.8 * (winner_blend - 1.5))) AS prob_winner_absolute,
    100.0 / (1 + exp(0.6 * (pred - 3.5))) AS prob_top3_absolute,
    100.0 / (1 + exp(0.5 * (top5_blend - 5.5))) AS prob_top5_absolute,
    100.0 / (1 + exp(0.3 * (pred - 10.5))) AS prob_top10_absolute
  FROM bl
),
rk AS (
  SELECT *, count(*) OVER (PARTITION BY race_id) AS n,
    (rank() OVER (PARTITION BY race_id ORDER BY winner_blend)
      + count(*) OVER (PARTITION BY race_id ORDER BY winner_blend RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / 2.0 AS r_w,
    (rank() OVER (PARTITION BY race_id ORDER BY pred)
      + count(*) OVER (PARTITION BY race_id ORDER BY pred RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / 2.0 AS r_p,
    (rank() OVER (PARTITION BY race_id ORDER BY top5_blend)
      + count(*) OVER (PARTITION BY race_id ORDER BY top5_blend RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)) / 2.0 AS r_5
  FROM pa
),
sc AS (
  SELECT *,
    CASE WHEN r_w <= 1 THEN 100.0 ELSE 50.0 / r_w END AS prob_winner_relative,
    CASE WHEN r_p <= 3 THEN 100.0 ELSE 100.0 * (1 - (r_p - 3) / (n - 3)) END AS prob_top3_relative,
    CASE WHEN r_5 <= 5 THEN 100.0 ELSE 100.0 * (1 - (r_5 - 5) / (n - 5)) END AS prob_top5_relative,
    CASE WHEN r_p <= 10 THEN 100.0 ELSE 100.0 * (1 - (r_p - 10) / (n - 10)) END AS prob_top10_relative
  FROM rk
)
