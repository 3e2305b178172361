WITH {{stand_in}}
SELECT race_id, result_seq, prob_winner_relative, prob_top3_relative, prob_top5_relative, prob_top10_relative FROM sc
