-- Arrival lag of valid claim lines.
WITH v AS (SELECT * FROM ({claims_load}) WHERE reject_reason IS NULL)
SELECT CAST(received_date - service_date AS INTEGER) AS lag_days, count(*) AS lines,
       count(DISTINCT claim_id) AS claims, (received_date - service_date) > 3 AS beyond_lookback
FROM v GROUP BY ALL
