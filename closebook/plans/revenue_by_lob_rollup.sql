-- 2016 revenue rolled up by quarter, stream and label.
WITH labelled AS (
  SELECT 'MOR' AS stream, 'MOR' AS line_of_bus, m.rev_amt, m.submittal_dte
  FROM mor_submittals m LEFT JOIN lcs_submittals_all l ON m.case_number = l.case_number
  UNION ALL
  SELECT 'LCS', line_of_bus, rev_amt, submittal_dte FROM lcs_submittals_all WHERE submittal_type = 'LCS Submittal'
  UNION ALL
  SELECT 'PEL', CASE WHEN l.service_provided IN ('DRO', 'Deep Search') AND l.line_of_bus = 'Securities' THEN 'Bulk Sec Add-back' WHEN l.service_provided IN ('DRO', 'Deep Search') AND l.line_of_bus = 'International' THEN 'Bulk Int''l Add-back' ELSE 'PEL' END, p.rev_amt, p.submittal_dte
  FROM pel_submittals p LEFT JOIN lcs_submittals_all l ON p.case_number = l.case_number
),
q AS (SELECT year(submittal_dte) || 'Q' || quarter(submittal_dte) AS quarter, stream, line_of_bus, rev_amt
      FROM labelled WHERE year(submittal_dte) = 2016)
SELECT 'label' AS level, quarter, stream, line_of_bus, CAST(coalesce(sum(rev_amt), 0) AS DECIMAL(38,2)) AS revenue FROM q GROUP BY quarter, stream, line_of_bus
UNION ALL
SELECT 'stream', quarter, stream, NULL, CAST(coalesce(sum(rev_amt), 0) AS DECIMAL(38,2)) FROM q GROUP BY quarter, stream
UNION ALL
SELECT 'quarter', quarter, NULL, NULL, CAST(coalesce(sum(rev_amt), 0) AS DECIMAL(38,2)) FROM q GROUP BY quarter
UNION ALL
SELECT 'total', NULL, NULL, NULL, CAST(coalesce(sum(rev_amt), 0) AS DECIMAL(38,2)) FROM q
