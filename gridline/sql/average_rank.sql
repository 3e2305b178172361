WITH {{stand_in}}
SELECT race_id, result_seq, pred AS score, r_p AS rank, n AS field_size FROM sc
