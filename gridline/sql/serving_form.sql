WITH r AS (
  SELECT driver_id, finishing_position AS pos,
    row_number() OVER (PARTITION BY driver_id ORDER BY race_date DESC, history_id DESC) AS rn
  FROM history_rows WHERE finishing_position IS NOT NULL
), a AS (
  SELECT driver_id, count(*) FILTER (WHERE rn <= 10) AS n,
    sum(CASE WHEN rn <= 3 THEN exp(-1 + (rn - 1) / 2.0) * pos END) / (exp(-1) + exp(-0.5) + exp(0)) AS f3,
    sum(CASE WHEN rn <= 5 THEN exp(-1 + (rn - 1) / 4.0) * pos END)
      / (SELECT sum(exp(-1 + i / 4.0)) FROM range(5) t(i)) AS f5,
    sum(CASE WHEN rn <= 10 THEN exp(-1 + (rn - 1) / 9.0) * pos END)
      / (SELECT sum(exp(-1 + i / 9.0)) FROM range(10) t(i)) AS f10
  FROM r GROUP BY driver_id
), d AS (SELECT DISTINCT driver_id FROM history_rows)
SELECT d.driver_id,
  CASE WHEN coalesce(n, 0) >= 3 THEN f3 ELSE 20.0 END AS form_last_3,
  CASE WHEN coalesce(n, 0) >= 5 THEN f5 ELSE 20.0 END AS form_last_5,
  CASE WHEN coalesce(n, 0) >= 10 THEN f10 ELSE 20.0 END AS form_last_10
FROM d LEFT JOIN a ON d.driver_id = a.driver_id
