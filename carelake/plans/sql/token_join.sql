-- Encounters joined to current patients by the token of the stripped patient id.
WITH p AS (
  SELECT trim(patient_id, {ws}) AS pid, gender, plan_type, row_number() OVER (PARTITION BY trim(patient_id, {ws})
    ORDER BY record_version DESC, extracted_at DESC, source_system ASC NULLS FIRST,
             patient_id NULLS FIRST, mrn NULLS FIRST, ssn NULLS FIRST, first_name NULLS FIRST,
             last_name NULLS FIRST, gender NULLS FIRST, date_of_birth NULLS FIRST, zip_code NULLS FIRST,
             address NULLS FIRST, phone NULLS FIRST, email NULLS FIRST, insurance_id NULLS FIRST,
             plan_type NULLS FIRST, fax NULLS FIRST, account_number NULLS FIRST,
             certificate_number NULLS FIRST, vehicle_id NULLS FIRST, device_id NULLS FIRST,
             url NULLS FIRST, ip_address NULLS FIRST, biometric_id NULLS FIRST, photo NULLS FIRST,
             notes NULLS FIRST) AS rn
  FROM ehr_patients WHERE trim(patient_id, {ws}) <> ''
)
SELECT {hmac(p.pid)} AS patient_token, e.encounter_id, e.encounter_class, p.gender, p.plan_type
FROM ehr_encounters e JOIN p ON p.rn = 1 AND p.pid = trim(e.patient_id, {ws})
