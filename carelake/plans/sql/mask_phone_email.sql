-- Phone numbers and email addresses redacted, "" when blank.
SELECT * REPLACE (
  CASE WHEN COALESCE(trim(phone, {ws}), '') = '' THEN '' ELSE '[REDACTED]' END AS phone,
  CASE WHEN COALESCE(trim(email, {ws}), '') = '' THEN '' ELSE '[REDACTED]' END AS email)
FROM ehr_patients
