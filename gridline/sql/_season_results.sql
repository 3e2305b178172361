m AS (SELECT race_id, max(fetched_at) AS latest FROM race_results GROUP BY race_id),
d AS (SELECT r.* FROM race_results r JOIN m ON r.race_id = m.race_id AND r.fetched_at = m.latest),
x AS (SELECT race_id, UNNEST(results) AS r, UNNEST(range(len(results))) AS result_seq FROM d),
cx AS (
  SELECT series_id, season,
    UNNEST(flatten(list_transform(events, lambda e: list_transform(coalesce(e.races, []),
      lambda r: {'track': e.track, 'race': r})))) AS c,
    UNNEST(range(len(flatten(list_transform(events, lambda e: coalesce(e.races, [])))))) AS race_seq
  FROM race_calendar
),
cal AS (
  SELECT c.race.id AS race_id, series_id, season, race_seq, c.track.id AS track_id, c.track.name AS track_name,
    c.track.track_type AS track_type,
    CASE WHEN regexp_full_match(c.race.scheduled, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
         THEN CAST(c.race.scheduled AS TIMESTAMPTZ) END AS race_date
  FROM cx
),
base AS (
  SELECT x.race_id, CAST(x.result_seq AS INTEGER) AS result_seq, cal.series_id, cal.season, cal.race_seq,
    cal.track_id, cal.track_name, cal.track_type, cal.race_date,
    r.driver.id AS driver_id, r.driver.full_name AS driver_full_name,
    r.car.team.id AS team_id, r.car.team.name AS team, r.car.manufacturer.id AS manufacturer_id,
    r.car.manufacturer.name AS manufacturer, r.position AS finishing_position, r.status AS finish_status,
    r.avg_speed AS avg_speed, r.laps_completed AS laps_completed, r.pit_stop_count AS pit_stop_count,
    r.start_position AS start_position, r.elapsed_time AS elapsed_time,
    r.points AS points, r.bonus_points AS bonus_points, r.penalty_points AS penalty_points
  FROM x JOIN cal ON x.race_id = cal.race_id
)
