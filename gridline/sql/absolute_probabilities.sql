WITH {{stand_in}}
SELECT race_id, result_seq, prob_winner_absolute, prob_top3_absolute, prob_top5_absolute, prob_top10_absolute FROM sc
