-- Final state of every PEL item after all month-end snapshots.
WITH items AS (SELECT *, CASE WHEN regexp_full_match(lt, '[0-9]+') THEN coalesce(nullif(ltrim(lt, '0'), ''), '0') ELSE lt END AS item FROM pel_pending WHERE lt IS NOT NULL),
cal AS (SELECT snapshot_date, lead(snapshot_date) OVER (ORDER BY snapshot_date) AS next_snapshot FROM (SELECT DISTINCT snapshot_date FROM pel_pending) s),
per_item AS (SELECT item, min(snapshot_date) AS first_listed, max(snapshot_date) AS last_listed, count(DISTINCT snapshot_date) AS times_listed FROM items GROUP BY item),
attrs AS (
  SELECT i.item, i.job, i.case_number, i.ta, i.proc_fee,
    row_number() OVER (PARTITION BY i.item ORDER BY i.job NULLS FIRST, i.case_number NULLS FIRST, i.ta NULLS FIRST, i.proc_fee NULLS FIRST) AS rn
  FROM items i JOIN per_item p ON p.item = i.item AND p.last_listed = i.snapshot_date
)
SELECT p.item AS lt, p.first_listed, p.last_listed, CAST(p.times_listed AS INT) AS times_listed,
  CASE WHEN c.next_snapshot IS NULL THEN 'pending' ELSE 'cleared' END AS status, c.next_snapshot AS cleared_after,
  a.job, a.case_number, a.ta, a.proc_fee
FROM per_item p JOIN attrs a ON a.item = p.item AND a.rn = 1 JOIN cal c ON c.snapshot_date = p.last_listed
