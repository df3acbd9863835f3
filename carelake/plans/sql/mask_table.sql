-- The default policy over the patient extract.
SELECT * REPLACE (
  CASE WHEN COALESCE(trim(patient_id, {ws}), '') = '' THEN '' ELSE {hmac(trim(patient_id, {ws}))} END AS patient_id,
  CASE WHEN COALESCE(trim(mrn, {ws}), '') = '' THEN '' ELSE {hmac(trim(mrn, {ws}))} END AS mrn,
  CASE WHEN COALESCE(trim(ssn, {ws}), '') = '' THEN '' ELSE {hmac(trim(ssn, {ws}))} END AS ssn,
  CASE WHEN COALESCE(trim(insurance_id, {ws}), '') = '' THEN '' ELSE {hmac(trim(insurance_id, {ws}))} END AS insurance_id,
  CASE WHEN COALESCE(trim(first_name, {ws}), '') = '' THEN '' ELSE '[REDACTED]' END AS first_name,
  CASE WHEN COALESCE(trim(last_name, {ws}), '') = '' THEN '' ELSE '[REDACTED]' END AS last_name,
  CASE WHEN COALESCE(trim(address, {ws}), '') = '' THEN '' ELSE '[REDACTED]' END AS address,
  CASE WHEN COALESCE(trim(phone, {ws}), '') = '' THEN '' ELSE '[REDACTED]' END AS phone,
  CASE WHEN COALESCE(trim(email, {ws}), '') = '' THEN '' ELSE '[REDACTED]' END AS email,
  CASE WHEN date_of_birth IS NULL OR date_of_birth = '' THEN ''
       WHEN regexp_matches(' ' || date_of_birth, '[^\p{L}\p{N}_]((19|20)\p{Nd}{2})([^\p{L}\p{N}_]|$)')
       THEN regexp_extract(' ' || date_of_birth, '[^\p{L}\p{N}_]((19|20)\p{Nd}{2})([^\p{L}\p{N}_]|$)', 1)
       ELSE '[DATE_REDACTED]' END AS date_of_birth,
  CASE WHEN length(regexp_replace(zip_code, '[^0-9]', '', 'g')) >= 3
       THEN substr(regexp_replace(zip_code, '[^0-9]', '', 'g'), 1, 3) ELSE '' END AS zip_code)
FROM ehr_patients
