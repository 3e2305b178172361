WITH m AS (SELECT race_id, max(fetched_at) AS latest FROM race_results GROUP BY race_id),
d AS (SELECT r.* FROM race_results r JOIN m ON r.race_id = m.race_id AND r.fetched_at = m.latest),
x AS (SELECT race_id, UNNEST(results) AS r, UNNEST(range(len(results))) AS result_seq FROM d)
SELECT race_id, CAST(result_seq AS INTEGER) AS result_seq, r.driver.id AS driver_id, r.status AS finish_status,
  coalesce(r.status NOT IN ('running', 'completed'), true) AS is_dnf,
  CASE WHEN r.status IN ('running', 'completed') AND r.elapsed_time IS NOT NULL THEN r.elapsed_time ELSE 0.0 END
    AS elapsed_time_seconds
FROM x
