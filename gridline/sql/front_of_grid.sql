WITH {{entrants}},
r AS (SELECT race_id FROM entry_lists ORDER BY fetched_at DESC, race_id ASC LIMIT 1),
cx AS (
  SELECT UNNEST(flatten(list_transform(events, lambda e: list_transform(coalesce(e.races, []),
      lambda r: {'track': e.track, 'race': r})))) AS c
  FROM race_calendar
),
tr AS (SELECT c.track.name AS track_name FROM cx WHERE c.race.id IN (SELECT race_id FROM r)),
f AS (
  SELECT ent.driver_id, ent.driver_full_name, ent.team,
    CAST(coalesce(nullif(grid.grid_position, 0), nullif(qual.qualifying_position, 0), 20) AS DOUBLE) AS start_position
  FROM ent LEFT JOIN grid ON ent.race_id = grid.race_id AND ent.driver_id = grid.driver_id
  LEFT JOIN qual ON ent.race_id = qual.race_id AND ent.driver_id = qual.driver_id
  WHERE ent.race_id IN (SELECT race_id FROM r)
),
hr AS (
  SELECT driver_id, finishing_position AS pos,
    row_number() OVER (PARTITION BY driver_id ORDER BY race_date DESC, history_id DESC) AS rn
  FROM history_rows WHERE finishing_position IS NOT NULL AND driver_id IN (SELECT driver_id FROM f)
),
form AS (
  SELECT driver_id, CASE WHEN count(*) FILTER (WHERE rn <= 5) >= 5 THEN
    sum(CASE WHEN rn <= 5 THEN exp(-1 + (rn - 1) / 4.0) * pos END) / (SELECT sum(exp(-1 + i / 4.0)) FROM range(5) t(i))
    END AS form_last_5
  FROM hr GROUP BY driver_id
),
ht AS (
  SELECT driver_id, finishing_position, row_number() OVER (PARTITION BY driver_id ORDER BY race_date, history_id) AS rn
  FROM history_rows WHERE track_name IN (SELECT track_name FROM tr) AND driver_id IN (SELECT driver_id FROM f)
),
trk AS (SELECT driver_id, avg(finishing_position) FILTER (WHERE rn <= 10) AS t, count(*) AS n FROM ht GROUP BY driver_id),
ranked AS (
  SELECT f.*, coalesce(form.form_last_5, 20.0) AS form_last_5,
    CASE WHEN trk.n IS NULL THEN 20.0 ELSE coalesce(trk.t, 20.0) END AS track_avg_finish_position,
    row_number() OVER (ORDER BY start_position, f.driver_id) AS rank
  FROM f LEFT JOIN form ON f.driver_id = form.driver_id LEFT JOIN trk ON f.driver_id = trk.driver_id
)
SELECT CAST(rank AS INTEGER) AS rank, driver_id, driver_full_name, start_position, form_last_5,
  track_avg_finish_position, team
FROM ranked WHERE rank <= 10
