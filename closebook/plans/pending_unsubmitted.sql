-- Items listed in PEL snapshots with no PEL submittal.
SELECT CASE WHEN regexp_full_match(lt, '[0-9]+') THEN coalesce(nullif(ltrim(lt, '0'), ''), '0') ELSE lt END AS lt, min(snapshot_date) AS first_listed, max(snapshot_date) AS last_listed, count(DISTINCT snapshot_date) AS snapshots
FROM pel_pending p WHERE lt IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM pel_submittals s WHERE CASE WHEN regexp_full_match(s.lt, '[0-9]+') THEN coalesce(nullif(ltrim(s.lt, '0'), ''), '0') ELSE s.lt END = CASE WHEN regexp_full_match(p.lt, '[0-9]+') THEN coalesce(nullif(ltrim(p.lt, '0'), ''), '0') ELSE p.lt END)
GROUP BY 1
