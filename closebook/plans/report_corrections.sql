-- Rows of two reports whose number differs between the lines landed by the month's end and all lines.
WITH bond_then AS (
  SELECT 'bond_fee_detail' AS report, strftime(CASE WHEN regexp_full_match(check_date, '[0-9]{8}') THEN try_strptime(check_date, '%Y%m%d')
              WHEN regexp_full_match(check_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(check_date, '%Y-%m-%d')
              WHEN regexp_full_match(check_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(check_date, '%m/%d/%Y') END::DATE, '%Y%m') AS month, CASE WHEN regexp_full_match(lt, '[0-9]+') THEN coalesce(nullif(ltrim(lt, '0'), ''), '0') ELSE lt END AS lt, case_number, cash_boi_fee AS amount
  FROM (SELECT * FROM pel_checks WHERE file_modified::DATE <= last_day(CASE WHEN regexp_full_match(check_date, '[0-9]{8}') THEN try_strptime(check_date, '%Y%m%d')
              WHEN regexp_full_match(check_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(check_date, '%Y-%m-%d')
              WHEN regexp_full_match(check_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(check_date, '%m/%d/%Y') END::DATE)) WHERE starts_with(source_file, '2016/') AND ta_acct = 'CSOS' AND cash_boi_fee > 0
),
bond_now AS (
  SELECT 'bond_fee_detail' AS report, strftime(CASE WHEN regexp_full_match(check_date, '[0-9]{8}') THEN try_strptime(check_date, '%Y%m%d')
              WHEN regexp_full_match(check_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(check_date, '%Y-%m-%d')
              WHEN regexp_full_match(check_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(check_date, '%m/%d/%Y') END::DATE, '%Y%m') AS month, CASE WHEN regexp_full_match(lt, '[0-9]+') THEN coalesce(nullif(ltrim(lt, '0'), ''), '0') ELSE lt END AS lt, case_number, cash_boi_fee AS amount
  FROM pel_checks WHERE starts_with(source_file, '2016/') AND ta_acct = 'CSOS' AND cash_boi_fee > 0
),
transfer_then AS (
WITH months AS (
  SELECT strftime(m, '%Y%m') AS check_month, CAST(m - INTERVAL 1 DAY AS DATE) AS prior,
         CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS current
  FROM (SELECT unnest(generate_series(DATE '2016-05-01', DATE '2016-12-01', INTERVAL 1 MONTH))::DATE AS m) g
),
lines AS (
  SELECT *, CASE WHEN regexp_full_match(lt, '[0-9]+') THEN coalesce(nullif(ltrim(lt, '0'), ''), '0') ELSE lt END AS lt_norm, cash_boi_fee + cash_proc_fee + div_proc_fee AS amount,
    split_part(source_file, '/', 2) AS check_month
  FROM (SELECT * FROM pel_checks WHERE file_modified::DATE <= last_day(try_strptime(split_part(source_file, '/', 2), '%Y%m')::DATE))
  WHERE len(string_split(source_file, '/')) = 3 AND ends_with(source_file, '.csv')
    AND substr(split_part(source_file, '/', 3), 3, 10) >= '2016-05-01'
),
paid AS (
  SELECT check_month, lt_norm AS lt, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS rev_amt,
    max(job) FILTER (WHERE rn = 1) AS job, max(case_number) FILTER (WHERE rn = 1) AS case_number,
    max(check_date) FILTER (WHERE rn = 1) AS check_dte, max(ta) FILTER (WHERE rn = 1) AS ta
  FROM (
    SELECT l.*, row_number() OVER (PARTITION BY l.check_month, lt_norm ORDER BY source_file, source_row) AS rn
    FROM lines l JOIN months m ON l.check_month = m.check_month AND split_part(l.source_file, '/', 1) = substr(m.check_month, 1, 4)
    WHERE lt_norm IS NOT NULL
  ) r GROUP BY check_month, lt_norm
),
new_paid AS (
  SELECT p.* FROM paid p JOIN months m USING (check_month)
  WHERE NOT EXISTS (SELECT 1 FROM pel_pending q WHERE q.snapshot_date = m.prior AND CASE WHEN regexp_full_match(q.lt, '[0-9]+') THEN coalesce(nullif(ltrim(q.lt, '0'), ''), '0') ELSE q.lt END = p.lt)
),
fresh AS (
  SELECT m.check_month, CASE WHEN regexp_full_match(q.lt, '[0-9]+') THEN coalesce(nullif(ltrim(q.lt, '0'), ''), '0') ELSE q.lt END AS lt, CAST(proc_fee + boi_fee + div_fee AS DECIMAL(38,2)) AS rev_amt,
    q.job, q.case_number, CAST(NULL AS VARCHAR) AS check_dte, q.ta, q.sub_dte
  FROM pel_pending q JOIN months m ON q.snapshot_date = m.current
  WHERE q.sub_dte > CAST(strftime(m.prior, '%Y%m%d') AS BIGINT)
),
stacked AS (
  SELECT check_month, lt, rev_amt, job, case_number, check_dte, ta, CAST(NULL AS BIGINT) AS sub_dte FROM new_paid
  UNION ALL SELECT * FROM fresh
),
transfers AS (
  SELECT s.check_month, s.lt, s.rev_amt, s.job, s.case_number, s.check_dte, s.ta, s.sub_dte, l.submittal_type, l.service_provided,
    CASE WHEN s.ta IN ('AT&T/Keane Direct', 'Wells Fargo', 'BROADRIDGE') THEN 'no'
         WHEN s.ta = 'American Stock Transfer' AND s.job IN (111991, 115000, 117761, 117815, 117963, 125955, 125700, 140000, 117961) THEN 'no'
         ELSE 'yes' END AS rev_share
  FROM stacked s JOIN lcs_submittals_all l ON s.case_number IS NOT DISTINCT FROM l.case_number
  WHERE l.submittal_type IS NOT NULL
)
SELECT * FROM transfers
),
transfer_now AS (
WITH months AS (
  SELECT strftime(m, '%Y%m') AS check_month, CAST(m - INTERVAL 1 DAY AS DATE) AS prior,
         CAST(m + INTERVAL 1 MONTH - INTERVAL 1 DAY AS DATE) AS current
  FROM (SELECT unnest(generate_series(DATE '2016-05-01', DATE '2016-12-01', INTERVAL 1 MONTH))::DATE AS m) g
),
lines AS (
  SELECT *, CASE WHEN regexp_full_match(lt, '[0-9]+') THEN coalesce(nullif(ltrim(lt, '0'), ''), '0') ELSE lt END AS lt_norm, cash_boi_fee + cash_proc_fee + div_proc_fee AS amount,
    split_part(source_file, '/', 2) AS check_month
  FROM pel_checks
  WHERE len(string_split(source_file, '/')) = 3 AND ends_with(source_file, '.csv')
    AND substr(split_part(source_file, '/', 3), 3, 10) >= '2016-05-01'
),
paid AS (
  SELECT check_month, lt_norm AS lt, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS rev_amt,
    max(job) FILTER (WHERE rn = 1) AS job, max(case_number) FILTER (WHERE rn = 1) AS case_number,
    max(check_date) FILTER (WHERE rn = 1) AS check_dte, max(ta) FILTER (WHERE rn = 1) AS ta
  FROM (
    SELECT l.*, row_number() OVER (PARTITION BY l.check_month, lt_norm ORDER BY source_file, source_row) AS rn
    FROM lines l JOIN months m ON l.check_month = m.check_month AND split_part(l.source_file, '/', 1) = substr(m.check_month, 1, 4)
    WHERE lt_norm IS NOT NULL
  ) r GROUP BY check_month, lt_norm
),
new_paid AS (
  SELECT p.* FROM paid p JOIN months m USING (check_month)
  WHERE NOT EXISTS (SELECT 1 FROM pel_pending q WHERE q.snapshot_date = m.prior AND CASE WHEN regexp_full_match(q.lt, '[0-9]+') THEN coalesce(nullif(ltrim(q.lt, '0'), ''), '0') ELSE q.lt END = p.lt)
),
fresh AS (
  SELECT m.check_month, CASE WHEN regexp_full_match(q.lt, '[0-9]+') THEN coalesce(nullif(ltrim(q.lt, '0'), ''), '0') ELSE q.lt END AS lt, CAST(proc_fee + boi_fee + div_fee AS DECIMAL(38,2)) AS rev_amt,
    q.job, q.case_number, CAST(NULL AS VARCHAR) AS check_dte, q.ta, q.sub_dte
  FROM pel_pending q JOIN months m ON q.snapshot_date = m.current
  WHERE q.sub_dte > CAST(strftime(m.prior, '%Y%m%d') AS BIGINT)
),
stacked AS (
  SELECT check_month, lt, rev_amt, job, case_number, check_dte, ta, CAST(NULL AS BIGINT) AS sub_dte FROM new_paid
  UNION ALL SELECT * FROM fresh
),
transfers AS (
  SELECT s.check_month, s.lt, s.rev_amt, s.job, s.case_number, s.check_dte, s.ta, s.sub_dte, l.submittal_type, l.service_provided,
    CASE WHEN s.ta IN ('AT&T/Keane Direct', 'Wells Fargo', 'BROADRIDGE') THEN 'no'
         WHEN s.ta = 'American Stock Transfer' AND s.job IN (111991, 115000, 117761, 117815, 117963, 125955, 125700, 140000, 117961) THEN 'no'
         ELSE 'yes' END AS rev_share
  FROM stacked s JOIN lcs_submittals_all l ON s.case_number IS NOT DISTINCT FROM l.case_number
  WHERE l.submittal_type IS NOT NULL
)
SELECT * FROM transfers
),
all_rows AS (
  SELECT *, 1 AS before, 0 AS after FROM bond_then
  UNION ALL SELECT *, 0, 1 FROM bond_now
  UNION ALL SELECT 'revenue_transfer', check_month, lt, case_number, rev_amt, 1, 0 FROM transfer_then
  UNION ALL SELECT 'revenue_transfer', check_month, lt, case_number, rev_amt, 0, 1 FROM transfer_now
)
SELECT report, month, lt, case_number, amount::DECIMAL(38,2) AS amount, sum(before)::BIGINT AS before, sum(after)::BIGINT AS after
FROM all_rows WHERE month BETWEEN '201605' AND '201612'
GROUP BY ALL HAVING sum(before) != sum(after)
