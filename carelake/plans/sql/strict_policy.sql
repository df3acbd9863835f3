-- The eighteen-identifier policy as of 2024-02-01 with small-area ZIPs and capped ages.
WITH pop AS (SELECT zip3, sum(population) AS total FROM zip_populations GROUP BY zip3),
b AS (
  SELECT *, trim(date_of_birth, {ws}) AS s,
         CASE WHEN length(regexp_replace(zip_code, '[^0-9]', '', 'g')) >= 3
              THEN substr(regexp_replace(zip_code, '[^0-9]', '', 'g'), 1, 3) ELSE '' END AS z3
  FROM ehr_patients
), d AS (
  SELECT *, CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(s, '%Y-%m-%d')::DATE
                 WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}') THEN try_strptime(s || '-01', '%Y-%m-%d')::DATE
                 WHEN regexp_full_match(s, '[0-9]{4}') THEN try_strptime(s || '-01-01', '%Y-%m-%d')::DATE END AS born
  FROM b
), a AS (
  SELECT d.*, pop.total, CASE WHEN born IS NOT NULL AND born <= DATE '2024-02-01'
                 THEN 2024 - year(born) - CASE WHEN (2, 1) < (month(born), day(born)) THEN 1 ELSE 0 END END AS age
  FROM d LEFT JOIN pop ON pop.zip3 = d.z3
)
SELECT
  CASE WHEN COALESCE(trim(patient_id, {ws}), '') = '' THEN '' ELSE {hmac(trim(patient_id, {ws}))} END AS patient_id,
  CASE WHEN COALESCE(trim(mrn, {ws}), '') = '' THEN '' ELSE {hmac(trim(mrn, {ws}))} END AS mrn,
  CASE WHEN COALESCE(trim(ssn, {ws}), '') = '' THEN '' ELSE {hmac(trim(ssn, {ws}))} END AS ssn,
  CASE WHEN COALESCE(trim(first_name, {ws}), '') = '' THEN '' ELSE '[REDACTED]' END AS first_name,
  CASE WHEN COALESCE(trim(last_name, {ws}), '') = '' THEN '' ELSE '[REDACTED]' END AS last_name,
  gender,
  CASE WHEN age >= 90 THEN ''
       WHEN date_of_birth IS NULL OR date_of_birth = '' THEN ''
       WHEN regexp_matches(' ' || date_of_birth, '[^\p{L}\p{N}_]((19|20)\p{Nd}{2})([^\p{L}\p{N}_]|$)')
       THEN regexp_extract(' ' || date_of_birth, '[^\p{L}\p{N}_]((19|20)\p{Nd}{2})([^\p{L}\p{N}_]|$)', 1)
       ELSE '[DATE_REDACTED]' END AS date_of_birth,
  CASE WHEN z3 = '' THEN '' WHEN total IS NULL OR total <= 20000 THEN '000' ELSE z3 END AS zip_code,
  CASE WHEN COALESCE(trim(address, {ws}), '') = '' THEN '' ELSE '[REDACTED]' END AS address,
  CASE WHEN COALESCE(trim(phone, {ws}), '') = '' THEN '' ELSE '[REDACTED]' END AS phone,
  CASE WHEN COALESCE(trim(email, {ws}), '') = '' THEN '' ELSE '[REDACTED]' END AS email,
  CASE WHEN COALESCE(trim(insurance_id, {ws}), '') = '' THEN '' ELSE {hmac(trim(insurance_id, {ws}))} END AS insurance_id,
  plan_type,
  CASE WHEN COALESCE(trim(fax, {ws}), '') = '' THEN '' ELSE '[REDACTED]' END AS fax,
  CASE WHEN COALESCE(trim(account_number, {ws}), '') = '' THEN '' ELSE {hmac(trim(account_number, {ws}))} END AS account_number,
  CASE WHEN COALESCE(trim(certificate_number, {ws}), '') = '' THEN '' ELSE '[REDACTED]' END AS certificate_number,
  CASE WHEN COALESCE(trim(vehicle_id, {ws}), '') = '' THEN '' ELSE '[REDACTED]' END AS vehicle_id,
  CASE WHEN COALESCE(trim(device_id, {ws}), '') = '' THEN '' ELSE {hmac(trim(device_id, {ws}))} END AS device_id,
  CASE WHEN COALESCE(trim(url, {ws}), '') = '' THEN '' ELSE '[REDACTED]' END AS url,
  CASE WHEN COALESCE(trim(ip_address, {ws}), '') = '' THEN '' ELSE '[REDACTED]' END AS ip_address,
  source_system, record_version,
  CASE WHEN age >= 90 THEN '90+' ELSE CAST(age AS VARCHAR) END AS age_group
FROM a
