-- LCS cases no PEL or MOR submittal or pending item refers to.
SELECT case_number, count(*) AS lcs_rows, CAST(coalesce(sum(rev_amt), 0) AS DECIMAL(38,2)) AS revenue, min(submittal_dte) AS first_dte
FROM lcs_submittals_all l WHERE case_number IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM pel_submittals x WHERE x.case_number = l.case_number)
  AND NOT EXISTS (SELECT 1 FROM mor_submittals x WHERE x.case_number = l.case_number)
  AND NOT EXISTS (SELECT 1 FROM pel_pending x WHERE x.case_number = l.case_number)
GROUP BY case_number
