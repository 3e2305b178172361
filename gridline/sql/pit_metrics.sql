WITH m AS (SELECT race_id, max(fetched_at) AS latest FROM race_results GROUP BY race_id),
d AS (SELECT r.* FROM race_results r JOIN m ON r.race_id = m.race_id AND r.fetched_at = m.latest),
x AS (SELECT race_id, UNNEST(results) AS r, UNNEST(range(len(results))) AS result_seq FROM d),
s AS (
  SELECT race_id, result_seq, r.driver.id AS driver_id,
    list_filter(coalesce(r.pit_stops, []), lambda p: coalesce(p.sequence, 0) >= 3) AS stops
  FROM x
), t AS (
  SELECT race_id, result_seq, driver_id,
    coalesce(list_sum(list_transform(stops, lambda p: CASE WHEN coalesce(p.out_time, 0) > 0 AND coalesce(p.in_time, 0) >= 0
      THEN coalesce(p.out_time, 0) - coalesce(p.in_time, 0) ELSE 0.0 END)), 0.0) AS pit_total_time,
    CAST(coalesce(list_sum(list_transform(stops, lambda p: coalesce(p.positions_gained, 0))), 0) AS INTEGER)
      AS pit_total_positions_change
  FROM s
)
SELECT race_id, CAST(result_seq AS INTEGER) AS result_seq, driver_id, pit_total_time, pit_total_positions_change,
  CASE WHEN pit_total_time > 0 THEN pit_total_positions_change / pit_total_time END AS pit_stop_efficiency
FROM t
