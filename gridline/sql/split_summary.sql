WITH {{split}}
SELECT 'split' AS level, split, CAST(NULL AS VARCHAR) AS track_type, count(*) AS rows, count(DISTINCT race_id) AS races
FROM lab GROUP BY split
UNION ALL
SELECT 'track_type', split, track_type, count(*), count(DISTINCT race_id) FROM lab WHERE split = 'test'
GROUP BY split, track_type
