-- Every PEL snapshot line with its process date, copy number and problem.
WITH r AS (
  SELECT snapshot_date, lt, job, sub_dte, CASE WHEN sub_dte BETWEEN 10000101 AND 99991231 THEN try_strptime(CAST(sub_dte AS VARCHAR), '%Y%m%d')::DATE END AS sub_date,
    CAST(row_number() OVER (PARTITION BY snapshot_date, job, lt, case_number, report_no, ta, ta_acct, item_type, sub_dte,
         shares, strike, proc_fee_pct, proc_fee, boi_fee, div_fee) AS INT) AS dup_rank
  FROM pel_pending
)
SELECT snapshot_date, lt, job, sub_date, dup_rank,
  CASE WHEN sub_dte IS NOT NULL AND sub_date IS NULL THEN 'bad_sub_dte' WHEN dup_rank > 1 THEN 'repeated_line' END AS problem
FROM r
