WITH {{facts}}
SELECT 'season' AS level, season, count(*) AS rows, count(*) FILTER (WHERE elapsed_time_seconds > 0) AS completed,
  count(*) FILTER (WHERE elapsed_time_seconds = 0) AS dnf,
  avg(elapsed_time_seconds) FILTER (WHERE elapsed_time_seconds > 0) AS mean_completed_time
FROM facts GROUP BY season
UNION ALL
SELECT 'overall', NULL, count(*), count(*) FILTER (WHERE elapsed_time_seconds > 0),
  count(*) FILTER (WHERE elapsed_time_seconds = 0), avg(elapsed_time_seconds) FILTER (WHERE elapsed_time_seconds > 0)
FROM facts
