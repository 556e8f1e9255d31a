-- Twenty cases with the most submitted revenue.
WITH c AS (
  SELECT case_number, rev_amt FROM pel_submittals UNION ALL SELECT case_number, rev_amt FROM mor_submittals
  UNION ALL SELECT case_number, rev_amt FROM lcs_submittals_all
), t AS (
  SELECT case_number, CAST(coalesce(sum(rev_amt), 0) AS DECIMAL(38,2)) AS revenue, count(*) AS rows
  FROM c WHERE case_number IS NOT NULL GROUP BY case_number
)
SELECT rank, case_number, revenue, rows FROM (
  SELECT CAST(row_number() OVER (ORDER BY revenue DESC, case_number COLLATE "C") AS INT) AS rank, * FROM t
) r WHERE rank <= 20
