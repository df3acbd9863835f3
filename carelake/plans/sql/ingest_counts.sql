-- Records per requested type (zeros included) and in total, over successful pages.
WITH r AS (
  SELECT requested_type FROM (SELECT requested_type, unnest(entry) AS e FROM fhir_pages WHERE http_status = 200)
  WHERE e.resource IS NOT NULL
), t(resource_type) AS (VALUES ('Patient'), ('Encounter'), ('Condition'), ('Observation'), ('MedicationRequest'))
SELECT t.resource_type, CAST(count(r.requested_type) AS BIGINT) AS records
FROM t LEFT JOIN r ON r.requested_type = t.resource_type GROUP BY t.resource_type
UNION ALL SELECT 'TOTAL', CAST(count(*) AS BIGINT) FROM r
