-- The URL of the first next link of each page.
SELECT page_id, nxt AS next_url, nxt IS NULL AS is_last FROM (
  SELECT page_id, list_filter(link, lambda l: l.rel = 'next' OR (l.rel IS NULL AND l.relation = 'next'))[1].url AS nxt
  FROM fhir_pages)
