WITH {{stand_in}}
SELECT race_id, result_seq, pred, winner_blend, top5_blend FROM sc
