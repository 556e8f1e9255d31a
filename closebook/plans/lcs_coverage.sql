-- Monthly PEL revenue and the part whose case is known to LCS.
WITH p AS (
  SELECT strftime(submittal_dte, '%Y%m') AS month, rev_amt,
    case_number IS NOT NULL AND EXISTS (SELECT 1 FROM lcs_submittals_all l WHERE l.case_number = pel_submittals.case_number) AS matched
  FROM pel_submittals WHERE submittal_dte IS NOT NULL
)
SELECT month, count(*) AS rows, count(*) FILTER (WHERE matched) AS matched_rows,
  CAST(coalesce(sum(rev_amt), 0) AS DECIMAL(38,2)) AS revenue,
  CAST(coalesce(sum(rev_amt) FILTER (WHERE matched), 0) AS DECIMAL(38,2)) AS matched_revenue
FROM p GROUP BY month
