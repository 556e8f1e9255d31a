-- Submitted revenue and cash of every item that any of the three tables names.
WITH lines AS (
  SELECT CASE WHEN regexp_full_match(lt, '[0-9]+') THEN coalesce(nullif(ltrim(lt, '0'), ''), '0') ELSE lt END AS item, CASE WHEN regexp_full_match(check_date, '[0-9]{8}') THEN try_strptime(check_date, '%Y%m%d')
              WHEN regexp_full_match(check_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(check_date, '%Y-%m-%d')
              WHEN regexp_full_match(check_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(check_date, '%m/%d/%Y') END::DATE AS check_dte,
         cash_boi_fee + cash_proc_fee + div_proc_fee AS amount, file_modified
  FROM pel_checks
  WHERE NOT (ends_with(source_file, 'r.csv') AND regexp_replace(source_file, 'r\.csv$', '.csv') IN (SELECT source_file FROM pel_checks))
),
posted AS (
  SELECT DISTINCT CASE WHEN regexp_full_match(lt, '[0-9]+') THEN coalesce(nullif(ltrim(lt, '0'), ''), '0') ELSE lt END AS item, rev_amt, submittal_dte FROM pel_submittals WHERE lt IS NOT NULL
),
items AS (
  SELECT CASE WHEN regexp_full_match(lt, '[0-9]+') THEN coalesce(nullif(ltrim(lt, '0'), ''), '0') ELSE lt END AS item FROM pel_submittals UNION SELECT CASE WHEN regexp_full_match(lt, '[0-9]+') THEN coalesce(nullif(ltrim(lt, '0'), ''), '0') ELSE lt END FROM pel_checks UNION SELECT CASE WHEN regexp_full_match(lt, '[0-9]+') THEN coalesce(nullif(ltrim(lt, '0'), ''), '0') ELSE lt END FROM pel_pending
),
submitted AS (SELECT item, coalesce(sum(rev_amt), 0) AS submitted FROM posted GROUP BY item),
paid AS (SELECT item, coalesce(sum(amount), 0) AS cash FROM lines GROUP BY item),
last_listed AS (SELECT DISTINCT CASE WHEN regexp_full_match(lt, '[0-9]+') THEN coalesce(nullif(ltrim(lt, '0'), ''), '0') ELSE lt END AS item FROM pel_pending WHERE snapshot_date = DATE '2016-12-31'),
joined AS (
  SELECT item, s.item IS NOT NULL AS is_submitted, p.item IS NOT NULL AS is_paid, l.item IS NOT NULL AS pending,
    coalesce(submitted, 0)::DECIMAL(38,2) AS submitted, coalesce(cash, 0)::DECIMAL(38,2) AS cash
  FROM items i LEFT JOIN submitted s USING (item) LEFT JOIN paid p USING (item) LEFT JOIN last_listed l USING (item)
  WHERE item IS NOT NULL
)
SELECT item AS lt, submitted, cash, (submitted - cash)::DECIMAL(38,2) AS difference, pending,
  CASE WHEN NOT is_submitted THEN 'unsubmitted' WHEN NOT is_paid THEN 'unpaid'
       WHEN submitted = cash THEN 'matched' WHEN submitted > cash THEN 'short' ELSE 'over' END AS status
FROM joined
