WITH m AS (SELECT race_id, max(fetched_at) AS latest FROM race_results GROUP BY race_id),
d AS (SELECT r.* FROM race_results r JOIN m ON r.race_id = m.race_id AND r.fetched_at = m.latest),
x AS (SELECT UNNEST(results) AS r FROM d),
t AS (SELECT CASE WHEN r.status IN ('running', 'completed') AND r.elapsed_time IS NOT NULL THEN r.elapsed_time ELSE 0.0 END AS v FROM x)
SELECT count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75, max(v) AS max
FROM t
