-- PEL pending lines per snapshot by age since the process date.
WITH a AS (SELECT snapshot_date, proc_fee, date_diff('day', CASE WHEN sub_dte BETWEEN 10000101 AND 99991231 THEN try_strptime(CAST(sub_dte AS VARCHAR), '%Y%m%d')::DATE END, snapshot_date) AS age FROM pel_pending)
SELECT snapshot_date,
  CASE WHEN age BETWEEN 0 AND 30 THEN '0-30' WHEN age BETWEEN 31 AND 60 THEN '31-60' WHEN age BETWEEN 61 AND 90 THEN '61-90'
       WHEN age BETWEEN 91 AND 180 THEN '91-180' WHEN age >= 181 THEN '181+' ELSE 'unknown' END AS bucket,
  count(*) AS rows, CAST(coalesce(sum(proc_fee), 0) AS DECIMAL(38,2)) AS proc_fee
FROM a GROUP BY 1, 2
