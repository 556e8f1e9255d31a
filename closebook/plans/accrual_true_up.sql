-- Accrued fees per month-end and class against the cash of the accrued items after that month-end.
WITH lines AS (
  SELECT CASE WHEN regexp_full_match(lt, '[0-9]+') THEN coalesce(nullif(ltrim(lt, '0'), ''), '0') ELSE lt END AS item, CASE WHEN regexp_full_match(check_date, '[0-9]{8}') THEN try_strptime(check_date, '%Y%m%d')
              WHEN regexp_full_match(check_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(check_date, '%Y-%m-%d')
              WHEN regexp_full_match(check_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(check_date, '%m/%d/%Y') END::DATE AS check_dte,
         cash_boi_fee + cash_proc_fee + div_proc_fee AS amount, file_modified
  FROM pel_checks
  WHERE NOT (ends_with(source_file, 'r.csv') AND regexp_replace(source_file, 'r\.csv$', '.csv') IN (SELECT source_file FROM pel_checks))
),
accrued_rows AS (
  SELECT snapshot_date, CASE WHEN regexp_full_match(lt, '[0-9]+') THEN coalesce(nullif(ltrim(lt, '0'), ''), '0') ELSE lt END AS item, proc_fee + boi_fee + div_fee AS fee,
    CASE WHEN ta = 'AT&T/Keane Direct' AND job = 5001 THEN 'PEL_ATT'
         WHEN ta = 'AT&T/Keane Direct' AND job IS DISTINCT FROM 5012 THEN 'PEL_KD'
         WHEN ta = 'Wells Fargo' THEN 'PEL_WF' END AS tatype
  FROM pel_pending
),
accrued AS (
  SELECT snapshot_date, tatype, coalesce(sum(fee), 0)::DECIMAL(38,2) AS accrued, count(DISTINCT item) AS items
  FROM accrued_rows WHERE tatype IS NOT NULL GROUP BY ALL
),
items AS (SELECT DISTINCT snapshot_date, tatype, item FROM accrued_rows WHERE tatype IS NOT NULL AND item IS NOT NULL),
paid AS (
  SELECT snapshot_date, tatype, count(DISTINCT item) AS paid_items, coalesce(sum(amount), 0)::DECIMAL(38,2) AS cash
  FROM items JOIN lines USING (item) WHERE check_dte > snapshot_date GROUP BY ALL
)
SELECT snapshot_date, tatype, items, accrued, coalesce(paid_items, 0) AS paid_items, coalesce(cash, 0)::DECIMAL(38,2) AS cash,
  (accrued - coalesce(cash, 0))::DECIMAL(38,2) AS open
FROM accrued LEFT JOIN paid USING (snapshot_date, tatype)
