-- PEL submitted items never paid and not pending at 2016-12-31.
SELECT CASE WHEN regexp_full_match(lt, '[0-9]+') THEN coalesce(nullif(ltrim(lt, '0'), ''), '0') ELSE lt END AS lt, count(*) AS rows, CAST(coalesce(sum(rev_amt), 0) AS DECIMAL(38,2)) AS rev_amt, min(submittal_dte) AS submitted
FROM pel_submittals s WHERE lt IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM pel_checks c WHERE CASE WHEN regexp_full_match(c.lt, '[0-9]+') THEN coalesce(nullif(ltrim(c.lt, '0'), ''), '0') ELSE c.lt END = CASE WHEN regexp_full_match(s.lt, '[0-9]+') THEN coalesce(nullif(ltrim(s.lt, '0'), ''), '0') ELSE s.lt END)
  AND NOT EXISTS (SELECT 1 FROM pel_pending p WHERE p.snapshot_date = DATE '2016-12-31' AND CASE WHEN regexp_full_match(p.lt, '[0-9]+') THEN coalesce(nullif(ltrim(p.lt, '0'), ''), '0') ELSE p.lt END = CASE WHEN regexp_full_match(s.lt, '[0-9]+') THEN coalesce(nullif(ltrim(s.lt, '0'), ''), '0') ELSE s.lt END)
GROUP BY 1
