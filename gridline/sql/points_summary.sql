WITH {{facts}}
SELECT avg(points) AS points_mean, min(points) AS points_min, max(points) AS points_max,
  count(bonus_points) AS bonus_count, avg(bonus_points) AS bonus_mean,
  count(penalty_points) AS penalty_count, avg(penalty_points) AS penalty_mean
FROM facts
