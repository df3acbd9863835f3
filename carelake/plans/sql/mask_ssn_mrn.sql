-- SSNs and MRNs replaced by tokens of their stripped values.
SELECT * REPLACE (
  CASE WHEN COALESCE(trim(mrn, {ws}), '') = '' THEN '' ELSE {hmac(trim(mrn, {ws}))} END AS mrn,
  CASE WHEN COALESCE(trim(ssn, {ws}), '') = '' THEN '' ELSE {hmac(trim(ssn, {ws}))} END AS ssn)
FROM ehr_patients
