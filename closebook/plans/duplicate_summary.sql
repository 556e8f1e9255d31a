-- June 2016 marked duplicates by line of business or source.
SELECT coalesce(line_of_bus, source) AS line_of_bus, count(coalesce(dup_case_number, lt)) AS count,
  regexp_replace(format('{:,.2f}', CAST(sum(rev_amt) AS DOUBLE)), '0$', '') AS revenue
FROM duplicate_submittals WHERE submittal_dte BETWEEN DATE '2016-06-01' AND DATE '2016-06-30'
GROUP BY 1
