-- Items paid in folder 2016/201609 that were not pending at 2016-08-31.
WITH lines AS (
  SELECT *,
    CASE WHEN regexp_full_match(check_date, '[0-9]{8}') THEN try_strptime(check_date, '%Y%m%d') WHEN regexp_full_match(check_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(check_date, '%Y-%m-%d') WHEN regexp_full_match(check_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(check_date, '%m/%d/%Y') END::DATE AS check_dte,
    CASE WHEN check_date IS NULL OR check_date IN ('', 'NA', 'N/A', 'NULL', 'NaN', '#N/A') THEN 'missing'
         WHEN (CASE WHEN regexp_full_match(check_date, '[0-9]{8}') THEN try_strptime(check_date, '%Y%m%d') WHEN regexp_full_match(check_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(check_date, '%Y-%m-%d') WHEN regexp_full_match(check_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(check_date, '%m/%d/%Y') END::DATE) IS NOT NULL THEN 'ok' ELSE 'bad' END AS date_status,
    CASE WHEN regexp_full_match(lt, '[0-9]+') THEN coalesce(nullif(ltrim(lt, '0'), ''), '0') ELSE lt END AS lt_norm,
    cash_boi_fee + cash_proc_fee + div_proc_fee AS amount,
    split_part(source_file, '/', 1) AS year_folder,
    split_part(source_file, '/', 2) AS check_month,
    substr(regexp_extract(source_file, '[^/]*$'), 3, 10) AS file_date
  FROM pel_checks
),
paid AS (
  SELECT lt_norm AS lt, CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS rev_amt,
    max(job) FILTER (WHERE rn = 1) AS job, max(case_number) FILTER (WHERE rn = 1) AS case_number,
    max(check_date) FILTER (WHERE rn = 1) AS check_dte, max(ta) FILTER (WHERE rn = 1) AS ta
  FROM (SELECT *, row_number() OVER (PARTITION BY lt_norm ORDER BY source_file, source_row) AS rn
        FROM lines
        WHERE starts_with(source_file, '2016/201609/') AND NOT contains(substr(source_file, 14), '/')
          AND ends_with(source_file, '.csv') AND file_date >= '2016-05-01' AND lt_norm IS NOT NULL) r
  GROUP BY lt_norm
),
new_paid AS (
  SELECT * FROM paid p WHERE NOT EXISTS (
    SELECT 1 FROM pel_pending q WHERE q.snapshot_date = DATE '2016-08-31'
      AND (CASE WHEN regexp_full_match(q.lt, '[0-9]+') THEN coalesce(nullif(ltrim(q.lt, '0'), ''), '0') ELSE q.lt END) = p.lt)
)
SELECT lt, rev_amt, job, case_number, check_dte, ta FROM new_paid
