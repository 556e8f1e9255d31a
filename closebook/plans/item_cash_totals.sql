-- Cash per item over all check lines with its first line's attributes.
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
ranked AS (SELECT *, row_number() OVER (PARTITION BY lt_norm ORDER BY source_file, source_row) AS rn FROM lines WHERE lt_norm IS NOT NULL)
SELECT lt_norm AS lt,
  CAST(coalesce(sum(amount), 0) AS DECIMAL(38,2)) AS rev_amt, count(*) AS lines,
  max(job) FILTER (WHERE rn = 1) AS job, max(case_number) FILTER (WHERE rn = 1) AS case_number,
  max(check_date) FILTER (WHERE rn = 1) AS check_date, max(ta) FILTER (WHERE rn = 1) AS ta,
  max(source_file) FILTER (WHERE rn = 1) AS first_file
FROM ranked GROUP BY lt_norm
