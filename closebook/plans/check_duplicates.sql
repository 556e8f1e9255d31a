-- Check line contents on two or more lines.
SELECT job, lt, case_number, check_date, ta, ta_acct, cash_boi_fee, cash_proc_fee, div_proc_fee,
  count(*) AS copies, count(DISTINCT source_file) AS files, min(source_file) AS first_file
FROM pel_checks
GROUP BY job, lt, case_number, check_date, ta, ta_acct, cash_boi_fee, cash_proc_fee, div_proc_fee
HAVING count(*) >= 2
