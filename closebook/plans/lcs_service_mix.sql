-- LCS submitted revenue by month, line of business and service.
SELECT strftime(submittal_dte, '%Y%m') AS month, line_of_bus, service_provided, count(*) AS rows,
  count(DISTINCT case_number) AS cases, CAST(coalesce(sum(rev_amt), 0) AS DECIMAL(38,2)) AS revenue
FROM lcs_submittals_all WHERE submittal_type = 'LCS Submittal' AND submittal_dte IS NOT NULL
GROUP BY 1, 2, 3
