-- One row per non-null resource of every page, with its 0-based position.
SELECT page_id, CAST(pos - 1 AS INTEGER) AS position, requested_type, entry[pos].resource AS resource
FROM (SELECT page_id, requested_type, entry, unnest(range(1, len(entry) + 1)) AS pos FROM fhir_pages)
WHERE entry[pos].resource IS NOT NULL
