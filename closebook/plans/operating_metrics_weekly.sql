-- Operating metrics detail of the business week 2016-09-26 to 2016-09-30.
WITH rows AS (
  SELECT 'MOR' AS line_of_bus, m.lt AS case_lt, m.rev_amt AS revenue, m.submittal_dte, m.job, m.ta
  FROM mor_submittals m LEFT JOIN lcs_submittals_all l ON m.case_number = l.case_number
  WHERE m.submittal_dte BETWEEN DATE '2016-09-26' AND DATE '2016-09-30'
  UNION ALL
  SELECT line_of_bus, case_number, rev_amt, submittal_dte, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR)
  FROM lcs_submittals_all WHERE submittal_dte BETWEEN DATE '2016-09-26' AND DATE '2016-09-30' AND submittal_type = 'LCS Submittal'
  UNION ALL
  SELECT CASE WHEN l.service_provided IN ('DRO', 'Deep Search') AND l.line_of_bus = 'Securities' THEN 'Bulk Sec Add-back' WHEN l.service_provided IN ('DRO', 'Deep Search') AND l.line_of_bus = 'International' THEN 'Bulk Int''l Add-back' ELSE 'PEL' END, p.lt, p.rev_amt, p.submittal_dte, p.job, p.ta
  FROM pel_submittals p LEFT JOIN lcs_submittals_all l ON p.case_number = l.case_number
  WHERE p.submittal_dte BETWEEN DATE '2016-09-26' AND DATE '2016-09-30'
)
SELECT line_of_bus, case_lt, regexp_replace(format('{:,.2f}', CAST(revenue AS DOUBLE)), '0$', '') AS revenue, submittal_dte, job, ta FROM rows
