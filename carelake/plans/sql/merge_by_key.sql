-- One row per encounter: highest version, latest extraction, then the greatest row.
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY record_version DESC, extracted_at DESC,
      patient_id DESC NULLS LAST, admission_date DESC NULLS LAST, discharge_date DESC NULLS LAST,
      encounter_class DESC NULLS LAST, facility DESC NULLS LAST, charge DESC NULLS LAST,
      source_system DESC NULLS LAST) AS rn
  FROM ehr_encounters) WHERE rn = 1
