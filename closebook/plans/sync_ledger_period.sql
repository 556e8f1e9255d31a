-- The three ledgers' rows dated in June 2016, in the lake layout.
SELECT 'pel' AS ledger, lt, case_number, rev_amt, submittal_dte, job, ta,
  CAST(NULL AS VARCHAR) AS line_of_bus, CAST(NULL AS VARCHAR) AS service_provided, CAST(NULL AS VARCHAR) AS submittal_type
FROM pel_submittals WHERE submittal_dte BETWEEN DATE '2016-06-01' AND DATE '2016-06-30'
UNION ALL
SELECT 'mor', lt, case_number, rev_amt, submittal_dte, job, ta, NULL, NULL, NULL
FROM mor_submittals WHERE submittal_dte BETWEEN DATE '2016-06-01' AND DATE '2016-06-30'
UNION ALL
SELECT 'lcs', NULL, case_number, rev_amt, submittal_dte, NULL, NULL, line_of_bus, service_provided, submittal_type
FROM lcs_submittals_all WHERE submittal_dte BETWEEN DATE '2016-06-01' AND DATE '2016-06-30'
