-- Items with checks but no PEL submittal.
SELECT CASE WHEN regexp_full_match(lt, '[0-9]+') THEN coalesce(nullif(ltrim(lt, '0'), ''), '0') ELSE lt END AS lt, count(*) AS lines, CAST(coalesce(sum(cash_boi_fee + cash_proc_fee + div_proc_fee), 0) AS DECIMAL(38,2)) AS cash,
  min(source_file) AS first_file
FROM pel_checks c WHERE lt IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM pel_submittals s WHERE CASE WHEN regexp_full_match(s.lt, '[0-9]+') THEN coalesce(nullif(ltrim(s.lt, '0'), ''), '0') ELSE s.lt END = CASE WHEN regexp_full_match(c.lt, '[0-9]+') THEN coalesce(nullif(ltrim(c.lt, '0'), ''), '0') ELSE c.lt END)
GROUP BY 1
