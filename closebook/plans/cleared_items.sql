-- Items that left the PEL pending list at each month-end, with that month folder's cash.
WITH items AS (SELECT DISTINCT snapshot_date, CASE WHEN regexp_full_match(lt, '[0-9]+') THEN coalesce(nullif(ltrim(lt, '0'), ''), '0') ELSE lt END AS lt FROM pel_pending WHERE lt IS NOT NULL),
cal AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev FROM (SELECT DISTINCT snapshot_date FROM pel_pending) s),
gone AS (
  SELECT c.snapshot_date, i.lt FROM cal c JOIN items i ON i.snapshot_date = c.prev
  WHERE NOT EXISTS (SELECT 1 FROM items j WHERE j.snapshot_date = c.snapshot_date AND j.lt = i.lt)
),
cash AS (
  SELECT split_part(source_file, '/', 2) AS check_month, CASE WHEN regexp_full_match(lt, '[0-9]+') THEN coalesce(nullif(ltrim(lt, '0'), ''), '0') ELSE lt END AS lt, count(*) AS lines,
    CAST(coalesce(sum(cash_boi_fee + cash_proc_fee + div_proc_fee), 0) AS DECIMAL(38,2)) AS cash
  FROM pel_checks WHERE lt IS NOT NULL GROUP BY 1, 2
)
SELECT g.snapshot_date, g.lt, coalesce(c.lines, 0) AS lines, c.cash, coalesce(c.lines, 0) > 0 AS paid
FROM gone g LEFT JOIN cash c ON c.check_month = strftime(g.snapshot_date, '%Y%m') AND c.lt = g.lt
