-- Rows posted two or more times in the PEL and MOR ledgers.
SELECT 'pel' AS ledger, lt, case_number, rev_amt, submittal_dte, job, ta, count(*) AS copies
FROM pel_submittals GROUP BY ALL HAVING count(*) >= 2
UNION ALL
SELECT 'mor', lt, case_number, rev_amt, submittal_dte, job, ta, count(*) FROM mor_submittals GROUP BY ALL HAVING count(*) >= 2
