-- Claims mart by service year and plan over the merged claims table.
WITH c AS ({claims_etl_run})
SELECT CAST(year(service_date) AS INTEGER) AS service_year, plan_type, count(*) AS claims,
       count(DISTINCT patient_id) AS patients,
       CAST(COALESCE(sum(billed), 0) AS DECIMAL(38,2)) AS billed,
       CAST(COALESCE(sum(paid), 0) AS DECIMAL(38,2)) AS paid,
       CAST(count(*) FILTER (WHERE status = 'denied') AS DOUBLE) / count(*) AS denial_rate
FROM c GROUP BY ALL
