-- Agent names that differ only by case or spacing.
WITH t AS (
  SELECT ta FROM pel_pending UNION ALL SELECT ta FROM pel_checks UNION ALL SELECT ta FROM pel_submittals UNION ALL SELECT ta FROM mor_submittals
), n AS (
  SELECT ta, count(*) AS rows, trim(regexp_replace(lower(ta), '[\s\p{Z}]+', ' ', 'g')) AS name_key FROM t WHERE ta IS NOT NULL GROUP BY ta
)
SELECT ta AS variant, name_key, rows FROM n
WHERE name_key IN (SELECT name_key FROM n GROUP BY name_key HAVING count(*) >= 2)
