WITH {{split}}
SELECT track_type, count(*) AS train_rows FROM lab WHERE split = 'train' AND track_type IS NOT NULL
GROUP BY track_type HAVING count(*) >= 50
