SELECT race, regexp_replace(regexp_replace(lower(race), '[^a-z0-9]+', '-', 'g'), '^-+|-+$', '', 'g') AS slug,
  count(*) AS pages
FROM odds_pages GROUP BY race
