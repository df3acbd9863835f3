-- Inpatients overnight, admissions and discharges per facility and day over current encounters.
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
), stays AS (
  SELECT facility, adm, dis FROM e
  WHERE rn = 1 AND encounter_class = 'inpatient' AND adm IS NOT NULL AND (dis IS NULL OR dis >= adm)
), days AS (
  SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-03-31', INTERVAL 1 DAY)) AS DATE) AS day
)
SELECT facility, day,
       count(*) FILTER (WHERE adm <= day AND (dis IS NULL OR dis > day)) AS occupied,
       count(*) FILTER (WHERE adm = day) AS admissions,
       count(*) FILTER (WHERE dis = day) AS discharges
FROM stays CROSS JOIN days GROUP BY ALL
