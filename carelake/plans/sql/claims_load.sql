-- Claim lines typed and tagged with the first failing reason.
-- {ws} is the set of characters Python's str.strip removes.
WITH s AS (
  SELECT trim(claim_id, {ws}) AS cid, trim(patient_id, {ws}) AS pid,
         trim(service_date, {ws}) AS sd, trim(received_date, {ws}) AS rd,
         lower(trim(status, {ws})) AS st, trim(billed, {ws}) AS b, trim(paid, {ws}) AS p,
         trim(version, {ws}) AS v, status AS raw_status, plan_type, file_name, line_no, loaded_at
  FROM claim_extracts
), t AS (
  SELECT *,
    COALESCE(CASE WHEN regexp_full_match(sd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(sd, '%Y-%m-%d')::DATE END,
             CASE WHEN regexp_full_match(sd, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(sd, '%m/%d/%Y')::DATE END) AS sdate,
    COALESCE(CASE WHEN regexp_full_match(rd, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(rd, '%Y-%m-%d')::DATE END,
             CASE WHEN regexp_full_match(rd, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(rd, '%m/%d/%Y')::DATE END) AS rdate,
    CASE WHEN regexp_full_match(b, '\$?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]{1,2})?')
         THEN CAST(replace(replace(b, '$', ''), ',', '') AS DECIMAL(18,2)) END AS billed_v,
    CASE WHEN regexp_full_match(p, '\$?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]{1,2})?')
         THEN CAST(replace(replace(p, '$', ''), ',', '') AS DECIMAL(18,2)) END AS paid_v,
    CASE WHEN regexp_full_match(v, '[0-9]{1,9}') AND CAST(v AS INTEGER) > 0 THEN CAST(v AS INTEGER) END AS ver
  FROM s
)
SELECT NULLIF(cid, '') AS claim_id, NULLIF(pid, '') AS patient_id, sdate AS service_date,
       rdate AS received_date, CASE WHEN st IN ('paid', 'open', 'denied') THEN st END AS status,
       billed_v AS billed, paid_v AS paid, plan_type, ver AS version, file_name, line_no, loaded_at,
       CASE WHEN cid IS NULL OR cid = '' THEN 'missing_key'
            WHEN sdate IS NULL OR rdate IS NULL THEN 'bad_date'
            WHEN (NULLIF(b, '') IS NOT NULL AND billed_v IS NULL) OR (NULLIF(p, '') IS NOT NULL AND paid_v IS NULL) THEN 'bad_amount'
            WHEN raw_status IS NULL OR st NOT IN ('paid', 'open', 'denied') THEN 'bad_status'
            WHEN ver IS NULL THEN 'bad_version' END AS reject_reason
FROM t
