-- Direct identifiers replaced by the placeholder, "" when blank.
SELECT * REPLACE (
  CASE WHEN COALESCE(trim(first_name, {ws}), '') = '' THEN '' ELSE '[REDACTED]' END AS first_name,
  CASE WHEN COALESCE(trim(last_name, {ws}), '') = '' THEN '' ELSE '[REDACTED]' END AS last_name,
  CASE WHEN COALESCE(trim(address, {ws}), '') = '' THEN '' ELSE '[REDACTED]' END AS address,
  CASE WHEN COALESCE(trim(phone, {ws}), '') = '' THEN '' ELSE '[REDACTED]' END AS phone,
  CASE WHEN COALESCE(trim(email, {ws}), '') = '' THEN '' ELSE '[REDACTED]' END AS email)
FROM ehr_patients
