-- Claims whose full rebuild differs from the incremental table (last run 2024-01-01, 3 days).
WITH full_t AS ({claims_etl_run}), incr AS ({incremental_lookback})
SELECT f.claim_id, CASE WHEN i.claim_id IS NULL THEN 'added' ELSE 'updated' END AS change,
       i.version AS incremental_version, f.version AS full_version
FROM full_t f LEFT JOIN incr i ON i.claim_id = f.claim_id
WHERE i.claim_id IS NULL
   OR i.patient_id IS DISTINCT FROM f.patient_id OR i.service_date IS DISTINCT FROM f.service_date
   OR i.received_date IS DISTINCT FROM f.received_date OR i.status IS DISTINCT FROM f.status
   OR i.billed IS DISTINCT FROM f.billed OR i.paid IS DISTINCT FROM f.paid
   OR i.plan_type IS DISTINCT FROM f.plan_type OR i.version IS DISTINCT FROM f.version
