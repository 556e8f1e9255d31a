-- Daily revenue per stream with its month-to-date total.
WITH d AS (
  SELECT 'PEL' AS stream, submittal_dte AS day, rev_amt FROM pel_submittals
  UNION ALL SELECT 'MOR', submittal_dte, rev_amt FROM mor_submittals
  UNION ALL SELECT 'LCS', submittal_dte, rev_amt FROM lcs_submittals_all WHERE submittal_type = 'LCS Submittal'
), daily AS (
  SELECT stream, day, CAST(coalesce(sum(rev_amt), 0) AS DECIMAL(38,2)) AS revenue FROM d WHERE day IS NOT NULL GROUP BY 1, 2
)
SELECT stream, day, revenue,
  CAST(sum(revenue) OVER (PARTITION BY stream, strftime(day, '%Y%m') ORDER BY day) AS DECIMAL(38,2)) AS mtd
FROM daily
