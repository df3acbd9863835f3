-- Claims merged from lines loaded before 2024-01-01, plus later lines whose service date
-- is on or after 2023-12-29 (three days before the last run).
WITH v AS (SELECT * FROM ({claims_load}) WHERE reject_reason IS NULL),
kept AS (
  SELECT * FROM v WHERE loaded_at < TIMESTAMPTZ '2024-01-01 00:00:00+00'
     OR service_date >= DATE '2023-12-29'
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY claim_id
           ORDER BY version DESC, loaded_at DESC, file_name DESC, line_no DESC) AS rn FROM kept
)
SELECT claim_id, patient_id, service_date, received_date, status, billed, paid, plan_type, version
FROM ranked WHERE rn = 1
