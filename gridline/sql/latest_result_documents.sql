WITH m AS (SELECT race_id, max(fetched_at) AS latest, count(*) AS docs FROM race_results GROUP BY race_id),
k AS (
  SELECT r.*, m.docs FROM race_results r JOIN m ON r.race_id = m.race_id AND r.fetched_at = m.latest
), c AS (SELECT race_id, count(*) AS kept FROM k GROUP BY race_id)
SELECT k.race_id, fetched_at, coalesce(name, 'Unknown') AS race_name, CAST(coalesce(len(results), 0) AS INTEGER) AS entries,
  CAST(docs - kept AS BIGINT) AS superseded
FROM k JOIN c ON k.race_id = c.race_id
