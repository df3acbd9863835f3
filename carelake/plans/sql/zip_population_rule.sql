-- ZIP prefixes of areas of 20,000 people or fewer, or unknown, replaced by '000'.
WITH pop AS (SELECT zip3, sum(population) AS total FROM zip_populations GROUP BY zip3),
z AS (
  SELECT *, CASE WHEN length(regexp_replace(zip_code, '[^0-9]', '', 'g')) >= 3
                 THEN substr(regexp_replace(zip_code, '[^0-9]', '', 'g'), 1, 3) ELSE '' END AS z3
  FROM ehr_patients
)
SELECT z.* EXCLUDE (z3) REPLACE (
  CASE WHEN z3 = '' THEN '' WHEN pop.total IS NULL OR pop.total <= 20000 THEN '000' ELSE z3 END AS zip_code)
FROM z LEFT JOIN pop ON pop.zip3 = z.z3
