-- Distinct patients and encounters by ZIP prefix and admission year over current rows.
WITH p AS (
  SELECT trim(patient_id, {ws}) AS pid, *, row_number() OVER (PARTITION BY trim(patient_id, {ws})
    ORDER BY record_version DESC, extracted_at DESC, source_system ASC NULLS FIRST,
             patient_id NULLS FIRST, mrn NULLS FIRST, ssn NULLS FIRST, first_name NULLS FIRST,
             last_name NULLS FIRST, gender NULLS FIRST, date_of_birth NULLS FIRST, zip_code NULLS FIRST,
             address NULLS FIRST, phone NULLS FIRST, email NULLS FIRST, insurance_id NULLS FIRST,
             plan_type NULLS FIRST, fax NULLS FIRST, account_number NULLS FIRST,
             certificate_number NULLS FIRST, vehicle_id NULLS FIRST, device_id NULLS FIRST,
             url NULLS FIRST, ip_address NULLS FIRST, biometric_id NULLS FIRST, photo NULLS FIRST,
             notes NULLS FIRST) AS rn
  FROM ehr_patients WHERE trim(patient_id, {ws}) <> ''
), pw AS (
  SELECT pid, CASE WHEN length(regexp_replace(zip_code, '[^0-9]', '', 'g')) >= 3
                   THEN substr(regexp_replace(zip_code, '[^0-9]', '', 'g'), 1, 3) ELSE '' END AS zip3
  FROM p WHERE rn = 1
), e AS (
  SELECT encounter_id, NULLIF(trim(patient_id, {ws}), '') AS pid,
         CASE WHEN regexp_full_match(substr(admission_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(substr(admission_date, 1, 10), '%Y-%m-%d')::DATE END AS adm,
         row_number() OVER (PARTITION BY encounter_id ORDER BY record_version DESC, extracted_at DESC,
             patient_id NULLS FIRST, admission_date NULLS FIRST, discharge_date NULLS FIRST,
             encounter_class NULLS FIRST, facility NULLS FIRST, charge NULLS FIRST,
             source_system NULLS FIRST) AS rn
  FROM ehr_encounters
)
SELECT pw.zip3, CAST(year(e.adm) AS INTEGER) AS admission_year, count(DISTINCT e.pid) AS patients,
       count(DISTINCT e.encounter_id) AS encounters
FROM e LEFT JOIN pw ON e.pid = pw.pid
WHERE e.rn = 1 AND e.adm IS NOT NULL GROUP BY ALL
