-- ZIP codes reduced to their first three ASCII digits.
SELECT * REPLACE (
  CASE WHEN length(regexp_replace(zip_code, '[^0-9]', '', 'g')) >= 3
       THEN substr(regexp_replace(zip_code, '[^0-9]', '', 'g'), 1, 3) ELSE '' END AS zip_code)
FROM ehr_patients
