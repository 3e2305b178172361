WITH {{split}}
SELECT race_id, race_date, race_order, split FROM sp
