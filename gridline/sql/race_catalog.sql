WITH s AS (
  SELECT page_seq, html, list_transform(regexp_extract_all(html, '(?is)<select\b[^>]*>(.*?)</select\s*>', 1), lambda x:
    list_transform(regexp_extract_all(x, '(?is)<option\b[^>]*>(.*?)</option\s*>', 1),
      lambda o: regexp_replace(regexp_replace(o, '(?s)<[^>]*>', '', 'g'), '^\s+|\s+$', '', 'g'))) AS opts
  FROM odds_pages
),
c AS (
  SELECT page_seq, html, list_filter(list_transform(
    list_filter(opts, lambda os: NOT regexp_matches(lower(array_to_string(os, chr(10))), 'outright winner|top 3|top 5|top 10|top 20|matchups')),
    lambda os: list_filter(os, lambda o: lower(o) NOT IN ('', 'select', 'choose'))), lambda os: len(os) > 0) AS choices
  FROM s
),
l AS (
  SELECT page_seq,
    CASE WHEN len(choices) > 0 THEN choices[1]
         WHEN regexp_matches(html, '(?is)<(?:h[12]\b[^>]*|\w+\s[^>]*\bclass\s*=\s*(?:"[^"]*title|''[^'']*title)[^>]*)>(.*?)</\w+\s*>')
           THEN [regexp_replace(regexp_replace(regexp_extract(html, '(?is)<(?:h[12]\b[^>]*|\w+\s[^>]*\bclass\s*=\s*(?:"[^"]*title|''[^'']*title)[^>]*)>(.*?)</\w+\s*>', 1),
                 '(?s)<[^>]*>', '', 'g'), '^\s+|\s+$', '', 'g')]
         ELSE ['Current Race'] END AS labels,
    CASE WHEN len(choices) > 0 THEN 'select'
         WHEN regexp_matches(html, '(?is)<(?:h[12]\b[^>]*|\w+\s[^>]*\bclass\s*=\s*(?:"[^"]*title|''[^'']*title)[^>]*)>(.*?)</\w+\s*>') THEN 'heading'
         ELSE 'default' END AS source
  FROM c
)
SELECT page_seq, CAST(unnest(range(len(labels))) AS INTEGER) AS option_seq, unnest(labels) AS label, source FROM l
