-- Failing rows per data rule over the source tables.
WITH r AS (
  SELECT 'patients_id_not_blank' AS rule_name,
         count(*) FILTER (WHERE COALESCE(trim(patient_id, {ws}), '') = '') AS failures FROM ehr_patients
  UNION ALL SELECT 'encounters_id_not_blank',
         count(*) FILTER (WHERE COALESCE(trim(patient_id, {ws}), '') = '') FROM ehr_encounters
  UNION ALL SELECT 'encounters_unique', COALESCE(sum(n - 1), 0) FROM (
         SELECT count(*) AS n FROM ehr_encounters GROUP BY encounter_id, record_version)
  UNION ALL SELECT 'encounter_class_accepted', count(*) FILTER (WHERE encounter_class IS NULL
         OR encounter_class NOT IN ('inpatient', 'outpatient', 'emergency', 'virtual')) FROM ehr_encounters
  UNION ALL SELECT 'encounters_patient_exists', count(*) FROM ehr_encounters
         WHERE trim(patient_id, {ws}) <> '' AND trim(patient_id, {ws}) NOT IN (
           SELECT trim(patient_id, {ws}) FROM ehr_patients WHERE patient_id IS NOT NULL)
  UNION ALL SELECT 'claims_id_not_blank', count(*) FILTER (WHERE COALESCE(trim(claim_id, {ws}), '') = '')
         FROM claim_extracts
  UNION ALL SELECT 'claim_status_accepted', count(*) FILTER (WHERE status IS NULL
         OR lower(trim(status, {ws})) NOT IN ('paid', 'open', 'denied')) FROM claim_extracts
  UNION ALL SELECT 'discharge_after_admission', count(*) FROM ehr_encounters
         WHERE try_strptime(CASE WHEN regexp_full_match(substr(discharge_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN substr(discharge_date, 1, 10) END, '%Y-%m-%d')
             < try_strptime(CASE WHEN regexp_full_match(substr(admission_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN substr(admission_date, 1, 10) END, '%Y-%m-%d')
)
SELECT rule_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM r
