WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY race, market ORDER BY scraped_at DESC, page_seq DESC) AS rn FROM odds_pages
)
SELECT race, market, max(CASE WHEN rn = 1 THEN page_seq END) AS latest_page_seq, count(*) AS pages,
  min(scraped_at) AS first_scraped_at, max(scraped_at) AS last_scraped_at
FROM r GROUP BY race, market
