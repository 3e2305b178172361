WITH x AS (
  SELECT series_id, season,
    UNNEST(flatten(list_transform(events, lambda e: list_transform(coalesce(e.races, []),
      lambda r: {'event_name': e.name, 'track': e.track, 'race': r})))) AS x,
    UNNEST(range(len(flatten(list_transform(events, lambda e: coalesce(e.races, [])))))) AS race_seq
  FROM race_calendar
)
SELECT series_id, season, CAST(race_seq AS INTEGER) AS race_seq,
  x.race.id AS race_id, x.race.name AS race_name, x.race.number AS race_number,
  x.event_name AS event_name, x.track.id AS track_id, x.track.name AS track_name,
  x.track.track_type AS track_type, x.track.city AS city, x.track.state AS state,
  x.race.distance AS distance_miles, x.race.laps AS laps, x.race.scheduled AS scheduled,
  CASE WHEN regexp_full_match(x.race.scheduled, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
       THEN CAST(x.race.scheduled AS TIMESTAMPTZ) END AS race_date,
  x.race.status AS status
FROM x
