-- Share of an agent's items unpaid after so many days, unpaid items counting until the end of 2016.
WITH items AS (
  SELECT CASE WHEN regexp_full_match(lt, '[0-9]+') THEN coalesce(nullif(ltrim(lt, '0'), ''), '0') ELSE lt END AS item, min(submittal_dte) AS submitted_on,
    min(trim(regexp_replace(lower(ta), '[\s\p{Z}]+', ' ', 'g'))) AS agent
  FROM pel_submittals WHERE lt IS NOT NULL GROUP BY 1
),
paid AS (
  SELECT item, min(day) AS paid_on FROM (SELECT CASE WHEN regexp_full_match(lt, '[0-9]+') THEN coalesce(nullif(ltrim(lt, '0'), ''), '0') ELSE lt END AS item, CASE WHEN regexp_full_match(check_date, '[0-9]{8}') THEN try_strptime(check_date, '%Y%m%d')
              WHEN regexp_full_match(check_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(check_date, '%Y-%m-%d')
              WHEN regexp_full_match(check_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(check_date, '%m/%d/%Y') END::DATE AS day FROM pel_checks)
  WHERE day <= DATE '2016-12-31' GROUP BY item
),
watched AS (
  SELECT agent, paid_on IS NOT NULL AS paid, greatest(date_diff('day', submitted_on, coalesce(paid_on, DATE '2016-12-31')), 0)::INT AS days
  FROM items LEFT JOIN paid USING (item) WHERE year(submitted_on) = 2016
),
steps AS (
  SELECT agent, days, count(*) AS paid,
    (SELECT count(*) FROM watched b WHERE b.agent IS NOT DISTINCT FROM a.agent AND b.days >= a.days) AS at_risk
  FROM watched a WHERE paid GROUP BY agent, days
)
SELECT agent, days, at_risk, paid,
  (SELECT product(1 - b.paid / b.at_risk) FROM steps b WHERE b.agent IS NOT DISTINCT FROM a.agent AND b.days <= a.days) AS unpaid_share
FROM steps a
