SELECT team, avg(finishing_position) AS team_avg_finish_position, count(*) AS team_races_count
FROM history_rows WHERE team IS NOT NULL GROUP BY team
