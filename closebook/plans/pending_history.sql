-- Longest runs of successive snapshots in which an item keeps its least values.
WITH cal AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS n FROM (SELECT DISTINCT snapshot_date FROM pel_pending)),
ranked AS (
  SELECT CASE WHEN regexp_full_match(lt, '[0-9]+') THEN coalesce(nullif(ltrim(lt, '0'), ''), '0') ELSE lt END AS item, n, job, case_number, ta, proc_fee,
    row_number() OVER (PARTITION BY item, n ORDER BY job NULLS FIRST, case_number NULLS FIRST, ta NULLS FIRST, proc_fee NULLS FIRST) AS r
  FROM pel_pending JOIN cal USING (snapshot_date) WHERE lt IS NOT NULL
),
listed AS (SELECT * FROM ranked WHERE r = 1),
runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY item, job, case_number, ta, proc_fee ORDER BY n) AS run FROM listed
),
spans AS (
  SELECT item, job, case_number, ta, proc_fee, min(n) AS first, max(n) + 1 AS after FROM runs GROUP BY item, job, case_number, ta, proc_fee, run
)
SELECT s.item AS lt, f.snapshot_date AS valid_from, t.snapshot_date AS valid_to,
  CASE WHEN t.snapshot_date IS NULL THEN NULL WHEN EXISTS (SELECT 1 FROM listed l WHERE l.item = s.item AND l.n = s.after) THEN 'changed' ELSE 'cleared' END AS ended,
  job, case_number, ta, proc_fee
FROM spans s JOIN cal f ON f.n = s.first LEFT JOIN cal t ON t.n = s.after
