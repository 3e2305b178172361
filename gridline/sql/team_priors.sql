WITH {{season_results}},
k AS (SELECT * FROM base WHERE team_id IS NOT NULL AND team_id <> '')
SELECT race_id, result_seq, team_id,
  count(*) OVER w AS team_races_count,
  avg(nullif(avg_speed, 0)) OVER w AS team_avg_speed,
  avg(nullif(finishing_position, 0)) OVER w AS team_avg_finish_position
FROM k
WINDOW w AS (PARTITION BY series_id, season, team_id ORDER BY race_seq * 1000000 + result_seq
             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
UNION ALL
SELECT race_id, result_seq, team_id, 0, NULL, NULL FROM base WHERE team_id IS NULL OR team_id = ''
