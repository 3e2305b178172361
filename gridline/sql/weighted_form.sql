WITH {{finishers}},
l AS (
  SELECT race_id, result_seq, driver_full_name,
    list(finishing_position) OVER (PARTITION BY driver_full_name ORDER BY chrono_rank
      ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS prev
  FROM fin WHERE driver_full_name IS NOT NULL
), f AS (
  SELECT race_id, result_seq, driver_full_name, prev,
    list_slice(prev, len(prev) - 2, len(prev)) AS p3, list_slice(prev, len(prev) - 4, len(prev)) AS p5, prev AS p10
  FROM l
)
SELECT race_id, result_seq, driver_full_name,
  CASE WHEN len(prev) >= 3 THEN list_sum(list_transform(range(3), lambda i: exp(-1 + i / 2.0) * p3[i + 1]))
       / list_sum(list_transform(range(3), lambda i: exp(-1 + i / 2.0))) ELSE 20.0 END AS form_last_3,
  CASE WHEN len(prev) >= 5 THEN list_sum(list_transform(range(5), lambda i: exp(-1 + i / 4.0) * p5[i + 1]))
       / list_sum(list_transform(range(5), lambda i: exp(-1 + i / 4.0))) ELSE 20.0 END AS form_last_5,
  CASE WHEN len(prev) >= 10 THEN list_sum(list_transform(range(10), lambda i: exp(-1 + i / 9.0) * p10[i + 1]))
       / list_sum(list_transform(range(10), lambda i: exp(-1 + i / 9.0))) ELSE 20.0 END AS form_last_10
FROM f
UNION ALL
SELECT race_id, result_seq, driver_full_name, 20.0, 20.0, 20.0 FROM fin WHERE driver_full_name IS NULL
