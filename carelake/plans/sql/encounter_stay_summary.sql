-- Volume and length of stay by class and admission month over current encounters.
WITH e AS (
  SELECT *,
         CASE WHEN regexp_full_match(substr(admission_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(substr(admission_date, 1, 10), '%Y-%m-%d')::DATE END AS adm,
         CASE WHEN regexp_full_match(substr(discharge_date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN try_strptime(substr(discharge_date, 1, 10), '%Y-%m-%d')::DATE END AS dis,
         row_number() OVER (PARTITION BY encounter_id ORDER BY record_version DESC, extracted_at DESC,
             patient_id NULLS FIRST, admission_date NULLS FIRST, discharge_date NULLS FIRST,
             encounter_class NULLS FIRST, facility NULLS FIRST, charge NULLS FIRST,
             source_system NULLS FIRST) AS rn
  FROM ehr_encounters
)
SELECT encounter_class, CAST(date_trunc('month', adm) AS DATE) AS admission_month, count(*) AS encounters,
       count(*) FILTER (WHERE dis IS NULL) AS open_stays,
       count(*) FILTER (WHERE dis - adm < 0) AS bad_stays,
       avg(CASE WHEN dis - adm >= 0 THEN dis - adm END) AS avg_stay_days,
       CAST(sum(charge) AS DECIMAL(28,2)) AS total_charge
FROM e WHERE rn = 1 AND adm IS NOT NULL GROUP BY ALL
