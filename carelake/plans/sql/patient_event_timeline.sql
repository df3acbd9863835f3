-- Encounters and merged claims per patient in date order with gaps between events.
WITH e AS (
  SELECT encounter_id, NULLIF(trim(patient_id, {ws}), '') AS pid,
         CASE WHEN regexp_full_match(substr(admission_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(substr(admission_date, 1, 10), '%Y-%m-%d')::DATE END AS adm,
         row_number() OVER (PARTITION BY encounter_id ORDER BY record_version DESC, extracted_at DESC,
             patient_id NULLS FIRST, admission_date NULLS FIRST, discharge_date NULLS FIRST,
             encounter_class NULLS FIRST, facility NULLS FIRST, charge NULLS FIRST,
             source_system NULLS FIRST) AS rn
  FROM ehr_encounters
), ev AS (
  SELECT pid AS patient_id, adm AS event_date, 'encounter' AS source, encounter_id AS event_id
  FROM e WHERE rn = 1 AND pid IS NOT NULL AND adm IS NOT NULL
  UNION ALL
  SELECT patient_id, service_date, 'claim', claim_id FROM ({claims_etl_run}) WHERE patient_id IS NOT NULL
)
SELECT patient_id,
       CAST(row_number() OVER (PARTITION BY patient_id ORDER BY event_date, source, event_id) AS INTEGER) AS seq,
       event_date, source, event_id,
       CAST(event_date - lag(event_date) OVER (PARTITION BY patient_id ORDER BY event_date, source, event_id) AS INTEGER) AS gap_days
FROM ev
