-- LCS cases with several rows and the rows PEL and MOR joins to them yield.
WITH l AS (SELECT case_number, count(*) AS lcs_rows FROM lcs_submittals_all WHERE case_number IS NOT NULL GROUP BY 1 HAVING count(*) >= 2),
p AS (SELECT case_number, count(*) AS n FROM pel_submittals GROUP BY 1),
m AS (SELECT case_number, count(*) AS n FROM mor_submittals GROUP BY 1)
SELECT l.case_number, l.lcs_rows, coalesce(p.n, 0) AS pel_rows, coalesce(m.n, 0) AS mor_rows,
  (coalesce(p.n, 0) + coalesce(m.n, 0)) * l.lcs_rows AS joined_rows
FROM l LEFT JOIN p ON p.case_number = l.case_number LEFT JOIN m ON m.case_number = l.case_number
