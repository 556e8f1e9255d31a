-- MOR pending list rolled forward month by month.
WITH items AS (SELECT DISTINCT snapshot_date, CASE WHEN regexp_full_match(lt, '[0-9]+') THEN coalesce(nullif(ltrim(lt, '0'), ''), '0') ELSE lt END AS lt FROM mor_pending WHERE lt IS NOT NULL),
cal AS (SELECT snapshot_date, lag(snapshot_date) OVER (ORDER BY snapshot_date) AS prev FROM (SELECT DISTINCT snapshot_date FROM mor_pending) s)
SELECT c.snapshot_date,
  (SELECT count(*) FROM items i WHERE i.snapshot_date = c.prev) AS opening,
  (SELECT count(*) FROM items i WHERE i.snapshot_date = c.snapshot_date
     AND NOT EXISTS (SELECT 1 FROM items j WHERE j.snapshot_date = c.prev AND j.lt = i.lt)) AS new,
  (SELECT count(*) FROM items i WHERE i.snapshot_date = c.prev
     AND NOT EXISTS (SELECT 1 FROM items j WHERE j.snapshot_date = c.snapshot_date AND j.lt = i.lt)) AS cleared,
  (SELECT count(*) FROM items i WHERE i.snapshot_date = c.snapshot_date) AS closing,
  (SELECT count(DISTINCT CASE WHEN regexp_full_match(lt, '[0-9]+') THEN coalesce(nullif(ltrim(lt, '0'), ''), '0') ELSE lt END) FROM mor_pending p WHERE p.snapshot_date = c.snapshot_date AND job IN (996005, 996020, 996045, 996954)) AS accrual_items
FROM cal c
