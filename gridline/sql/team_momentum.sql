WITH {{finishers}}
SELECT race_id, result_seq, team,
  coalesce(avg(finishing_position) OVER (PARTITION BY team ORDER BY chrono_rank ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), 20.0)
    AS team_momentum
FROM fin WHERE team IS NOT NULL
UNION ALL
SELECT race_id, result_seq, team, 20.0 FROM fin WHERE team IS NULL
