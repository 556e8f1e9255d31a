-- Lines, items, repeats and fee totals per snapshot.
WITH p AS (
  SELECT snapshot_date, count(*) AS pel_rows, count(DISTINCT CASE WHEN regexp_full_match(lt, '[0-9]+') THEN coalesce(nullif(ltrim(lt, '0'), ''), '0') ELSE lt END) AS pel_items,
    CAST(coalesce(sum(proc_fee), 0) AS DECIMAL(38,2)) AS proc_fee, CAST(coalesce(sum(boi_fee), 0) AS DECIMAL(38,2)) AS boi_fee,
    CAST(coalesce(sum(div_fee), 0) AS DECIMAL(38,2)) AS div_fee
  FROM pel_pending GROUP BY 1
), d AS (SELECT snapshot_date, count(*) AS lines FROM (SELECT DISTINCT * FROM pel_pending) x GROUP BY 1),
m AS (SELECT snapshot_date, count(*) AS mor_rows FROM mor_pending GROUP BY 1),
s AS (SELECT snapshot_date FROM p UNION SELECT snapshot_date FROM m)
SELECT s.snapshot_date, coalesce(p.pel_rows, 0) AS pel_rows, coalesce(m.mor_rows, 0) AS mor_rows,
  coalesce(p.pel_items, 0) AS pel_items, coalesce(p.pel_rows, 0) - coalesce(d.lines, 0) AS pel_repeats,
  coalesce(p.proc_fee, 0) AS proc_fee, coalesce(p.boi_fee, 0) AS boi_fee, coalesce(p.div_fee, 0) AS div_fee
FROM s LEFT JOIN p USING (snapshot_date) LEFT JOIN d USING (snapshot_date) LEFT JOIN m USING (snapshot_date)
