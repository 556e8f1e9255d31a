-- Cash per check month and landing month, with running totals and the part that landed after the month.
WITH lines AS (
  SELECT CASE WHEN regexp_full_match(lt, '[0-9]+') THEN coalesce(nullif(ltrim(lt, '0'), ''), '0') ELSE lt END AS item, CASE WHEN regexp_full_match(check_date, '[0-9]{8}') THEN try_strptime(check_date, '%Y%m%d')
              WHEN regexp_full_match(check_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(check_date, '%Y-%m-%d')
              WHEN regexp_full_match(check_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(check_date, '%m/%d/%Y') END::DATE AS check_dte,
         cash_boi_fee + cash_proc_fee + div_proc_fee AS amount, file_modified
  FROM pel_checks
  WHERE NOT (ends_with(source_file, 'r.csv') AND regexp_replace(source_file, 'r\.csv$', '.csv') IN (SELECT source_file FROM pel_checks))
),
per_month AS (
  SELECT strftime(check_dte, '%Y%m') AS month, strftime(file_modified, '%Y%m') AS landed_month,
         count(*) AS lines, coalesce(sum(amount), 0)::DECIMAL(38,2) AS cash
  FROM lines WHERE check_dte IS NOT NULL GROUP BY 1, 2
)
SELECT month, landed_month, lines, cash,
  (SELECT sum(b.cash) FROM per_month b WHERE b.month = a.month AND b.landed_month <= a.landed_month)::DECIMAL(38,2) AS cash_to_date,
  coalesce((SELECT sum(b.cash) FROM per_month b WHERE b.month = a.month AND b.landed_month <= a.landed_month AND b.landed_month > b.month), 0)::DECIMAL(38,2) AS adjustment
FROM per_month a
