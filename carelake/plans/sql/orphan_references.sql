-- Referenced patient ids that no patient extract holds.
WITH known AS (SELECT DISTINCT trim(patient_id, {ws}) AS pid FROM ehr_patients),
refs AS (
  SELECT 'ehr_encounters' AS source, trim(patient_id, {ws}) AS pid FROM ehr_encounters
  UNION ALL SELECT 'claim_extracts', trim(patient_id, {ws}) FROM claim_extracts
)
SELECT source, pid AS patient_id, count(*) AS rows FROM refs
WHERE pid <> '' AND pid NOT IN (SELECT pid FROM known WHERE pid IS NOT NULL) GROUP BY ALL
