-- Ages over 89 pooled as '90+' with the birth year blanked, as of 2024-02-01.
WITH b AS (
  SELECT patient_id, source_system, record_version, date_of_birth, trim(date_of_birth, {ws}) AS s FROM ehr_patients
), d AS (
  SELECT *, CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(s, '%Y-%m-%d')::DATE
                 WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}') THEN try_strptime(s || '-01', '%Y-%m-%d')::DATE
                 WHEN regexp_full_match(s, '[0-9]{4}') THEN try_strptime(s || '-01-01', '%Y-%m-%d')::DATE END AS born
  FROM b
), a AS (
  SELECT *, CASE WHEN born IS NOT NULL AND born <= DATE '2024-02-01'
                 THEN 2024 - year(born) - CASE WHEN (2, 1) < (month(born), day(born)) THEN 1 ELSE 0 END END AS age
  FROM d
)
SELECT patient_id, source_system, record_version,
       CASE WHEN age >= 90 THEN '90+' ELSE CAST(age AS VARCHAR) END AS age_group,
       CASE WHEN age >= 90 THEN ''
            WHEN date_of_birth IS NULL OR date_of_birth = '' THEN ''
            WHEN regexp_matches(' ' || date_of_birth, '[^\p{L}\p{N}_]((19|20)\p{Nd}{2})([^\p{L}\p{N}_]|$)')
            THEN regexp_extract(' ' || date_of_birth, '[^\p{L}\p{N}_]((19|20)\p{Nd}{2})([^\p{L}\p{N}_]|$)', 1)
            ELSE '[DATE_REDACTED]' END AS birth_year
FROM a
