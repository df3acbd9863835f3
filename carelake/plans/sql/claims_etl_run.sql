-- The claims table: one row per claim id among valid lines, highest version, then
-- latest loaded_at, then greatest file name and line number.
WITH loaded AS ({claims_load}), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY claim_id
           ORDER BY version DESC, loaded_at DESC, file_name DESC, line_no DESC) AS rn
  FROM loaded WHERE reject_reason IS NULL
)
SELECT claim_id, patient_id, service_date, received_date, status, billed, paid, plan_type, version
FROM ranked WHERE rn = 1
