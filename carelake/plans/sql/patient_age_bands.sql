-- Current patients by age band (as of 2024-02-01) and gender.
WITH p AS (
  SELECT gender, trim(date_of_birth, {ws}) AS s, row_number() OVER (PARTITION BY trim(patient_id, {ws})
    ORDER BY record_version DESC, extracted_at DESC, source_system ASC NULLS FIRST,
             patient_id NULLS FIRST, mrn NULLS FIRST, ssn NULLS FIRST, first_name NULLS FIRST,
             last_name NULLS FIRST, gender NULLS FIRST, date_of_birth NULLS FIRST, zip_code NULLS FIRST,
             address NULLS FIRST, phone NULLS FIRST, email NULLS FIRST, insurance_id NULLS FIRST,
             plan_type NULLS FIRST, fax NULLS FIRST, account_number NULLS FIRST,
             certificate_number NULLS FIRST, vehicle_id NULLS FIRST, device_id NULLS FIRST,
             url NULLS FIRST, ip_address NULLS FIRST, biometric_id NULLS FIRST, photo NULLS FIRST,
             notes NULLS FIRST) AS rn
  FROM ehr_patients WHERE trim(patient_id, {ws}) <> ''
), d AS (
  SELECT gender, CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(s, '%Y-%m-%d')::DATE
                      WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}') THEN try_strptime(s || '-01', '%Y-%m-%d')::DATE
                      WHEN regexp_full_match(s, '[0-9]{4}') THEN try_strptime(s || '-01-01', '%Y-%m-%d')::DATE END AS born
  FROM p WHERE rn = 1
), a AS (
  SELECT gender, CASE WHEN born IS NOT NULL AND born <= DATE '2024-02-01'
                 THEN 2024 - year(born) - CASE WHEN (2, 1) < (month(born), day(born)) THEN 1 ELSE 0 END END AS age
  FROM d
)
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age <= 17 THEN '0-17' WHEN age <= 34 THEN '18-34'
            WHEN age <= 49 THEN '35-49' WHEN age <= 64 THEN '50-64' WHEN age <= 89 THEN '65-89'
            ELSE '90+' END AS band, gender, count(*) AS patients
FROM a GROUP BY ALL
