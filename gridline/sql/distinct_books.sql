WITH {{books_seen}}
SELECT DISTINCT unnest(books) AS book FROM detected
