img AS (
  SELECT page_seq, list_transform(regexp_extract_all(html, '(?is)<img\b[^>]*>'), lambda t:
    CASE WHEN regexp_extract(t, '(?is)\balt\s*=\s*"([^"]*)"', 1) <> '' THEN regexp_extract(t, '(?is)\balt\s*=\s*"([^"]*)"', 1)
         WHEN regexp_extract(t, '(?is)\balt\s*=\s*''([^'']*)''', 1) <> '' THEN regexp_extract(t, '(?is)\balt\s*=\s*''([^'']*)''', 1)
         WHEN regexp_extract(t, '(?is)\btitle\s*=\s*"([^"]*)"', 1) <> '' THEN regexp_extract(t, '(?is)\btitle\s*=\s*"([^"]*)"', 1)
         ELSE regexp_extract(t, '(?is)\btitle\s*=\s*''([^'']*)''', 1) END) AS texts
  FROM odds_pages
),
hits AS (
  SELECT page_seq, flatten(list_transform(texts, lambda x: list_filter(
    ['LineHouse', 'OddsBay', 'PrimeWager', 'Northbet', 'CoinLine', 'Stakeyard', 'BetHarbor', 'Wagerly', 'Fairline', 'Topstake', 'RiverPlay'],
    lambda b: contains(replace(lower(x), ' ', ''), replace(lower(b), ' ', ''))))) AS seen
  FROM img
),
firsts AS (
  SELECT page_seq, list_filter(seen, lambda b, i: list_position(seen, b) = i) AS seen FROM hits
),
detected AS (
  SELECT page_seq,
    CASE WHEN len(seen) > 0 THEN seen ELSE ['LineHouse', 'OddsBay', 'PrimeWager', 'Northbet', 'CoinLine', 'Stakeyard'] END AS books,
    len(seen) = 0 AS fallback
  FROM firsts
)
