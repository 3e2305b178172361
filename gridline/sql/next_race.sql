WITH x AS (
  SELECT series_id, season,
    UNNEST(flatten(list_transform(events, lambda e: list_transform(coalesce(e.races, []),
      lambda r: {'track': e.track, 'race': r})))) AS x,
    UNNEST(range(len(flatten(list_transform(events, lambda e: coalesce(e.races, [])))))) AS race_seq
  FROM race_calendar
), s AS (
  SELECT series_id, season, race_seq, x.race.id AS race_id, x.race.name AS race_name,
    x.track.name AS track_name, x.track.track_type AS track_type, x.race.status AS status,
    CASE WHEN regexp_full_match(x.race.scheduled, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})')
         THEN CAST(x.race.scheduled AS TIMESTAMPTZ) END AS race_date
  FROM x
), r AS (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY race_date, season, race_seq) AS rn
  FROM s WHERE race_date > TIMESTAMPTZ '2025-01-01 00:00:00+00:00'
)
SELECT series_id, race_id, race_name, season, race_date, track_name, track_type, status FROM r WHERE rn = 1
