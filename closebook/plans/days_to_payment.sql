-- Days from each PEL item's first submittal to its first check.
WITH s AS (SELECT CASE WHEN regexp_full_match(lt, '[0-9]+') THEN coalesce(nullif(ltrim(lt, '0'), ''), '0') ELSE lt END AS lt, min(submittal_dte) AS submitted FROM pel_submittals WHERE lt IS NOT NULL GROUP BY 1),
c AS (SELECT CASE WHEN regexp_full_match(lt, '[0-9]+') THEN coalesce(nullif(ltrim(lt, '0'), ''), '0') ELSE lt END AS lt, min(CASE WHEN regexp_full_match(check_date, '[0-9]{8}') THEN try_strptime(check_date, '%Y%m%d') WHEN regexp_full_match(check_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(check_date, '%Y-%m-%d') WHEN regexp_full_match(check_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(check_date, '%m/%d/%Y') END::DATE) AS first_paid FROM pel_checks WHERE lt IS NOT NULL GROUP BY 1)
SELECT lt, submitted, first_paid, CAST(date_diff('day', submitted, first_paid) AS INT) AS days
FROM s JOIN c USING (lt) WHERE submitted IS NOT NULL AND first_paid IS NOT NULL
