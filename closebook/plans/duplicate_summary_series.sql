-- Marked duplicates per month by line of business or source.
SELECT strftime(submittal_dte, '%Y%m') AS month, coalesce(line_of_bus, source) AS line_of_bus,
  count(coalesce(dup_case_number, lt)) AS count, CAST(sum(rev_amt) AS DECIMAL(38,2)) AS revenue
FROM duplicate_submittals WHERE submittal_dte IS NOT NULL GROUP BY 1, 2
