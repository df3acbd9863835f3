-- Identifier columns replaced by HMAC-SHA256 tokens of their stripped values.
SELECT * REPLACE (
  CASE WHEN COALESCE(trim(patient_id, {ws}), '') = '' THEN '' ELSE {hmac(trim(patient_id, {ws}))} END AS patient_id,
  CASE WHEN COALESCE(trim(mrn, {ws}), '') = '' THEN '' ELSE {hmac(trim(mrn, {ws}))} END AS mrn,
  CASE WHEN COALESCE(trim(ssn, {ws}), '') = '' THEN '' ELSE {hmac(trim(ssn, {ws}))} END AS ssn,
  CASE WHEN COALESCE(trim(insurance_id, {ws}), '') = '' THEN '' ELSE {hmac(trim(insurance_id, {ws}))} END AS insurance_id)
FROM ehr_patients
