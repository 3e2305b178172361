SELECT manufacturer, track_type, avg(finishing_position) AS manu_track_type_avg
FROM history_rows WHERE manufacturer IS NOT NULL AND track_type IS NOT NULL GROUP BY manufacturer, track_type
