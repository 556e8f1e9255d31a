-- Large submittals dated in the last six days of each 2016 month.
SELECT strftime(submittal_dte, '%Y%m') AS month, lt, rev_amt, submittal_dte, 'PEL' AS source, CAST(NULL AS VARCHAR) AS line_of_bus, CAST(NULL AS VARCHAR) AS case_number
FROM pel_submittals WHERE year(submittal_dte) = 2016 AND date_diff('day', submittal_dte, last_day(submittal_dte)) <= 5 AND rev_amt > 1000
UNION ALL
SELECT strftime(submittal_dte, '%Y%m') AS month, lt, rev_amt, submittal_dte, 'MOR', NULL, NULL FROM mor_submittals WHERE year(submittal_dte) = 2016 AND date_diff('day', submittal_dte, last_day(submittal_dte)) <= 5 AND rev_amt > 1000
UNION ALL
SELECT strftime(submittal_dte, '%Y%m') AS month, NULL, rev_amt, submittal_dte, 'Location', line_of_bus, case_number FROM lcs_submittals_all
WHERE year(submittal_dte) = 2016 AND date_diff('day', submittal_dte, last_day(submittal_dte)) <= 5 AND submittal_type = 'LCS Submittal' AND rev_amt > 5000 AND line_of_bus IS DISTINCT FROM 'Banking'
