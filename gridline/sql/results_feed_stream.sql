WITH m AS (SELECT race_id, max(fetched_at) AS latest FROM race_results GROUP BY race_id),
d AS (SELECT r.* FROM race_results r JOIN m ON r.race_id = m.race_id AND r.fetched_at = m.latest),
x AS (SELECT race_id, fetched_at, coalesce(name, 'Unknown') AS race_name, UNNEST(results) AS r,
        UNNEST(range(len(results))) AS result_seq FROM d)
SELECT race_id, CAST(result_seq AS INTEGER) AS result_seq, r.driver.id AS driver_id, r.position AS finishing_position,
  r.status AS finish_status, race_name, fetched_at
FROM x
