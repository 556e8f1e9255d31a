-- Cash received per submittal month and age in months, for every age up to December 2016.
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
  SELECT item, date_trunc('month', min(submittal_dte))::DATE AS first, coalesce(sum(rev_amt), 0) AS submitted FROM posted GROUP BY item
),
cohorts AS (SELECT first, sum(submitted)::DECIMAL(38,2) AS submitted FROM items WHERE first <= DATE '2016-12-31' GROUP BY first),
ages AS (SELECT first, submitted, unnest(range(0, date_diff('month', first, DATE '2016-12-01') + 1)) AS age FROM cohorts),
received AS (
  SELECT first, greatest(date_diff('month', first, check_dte), 0) AS age, sum(amount) AS cash
  FROM items JOIN lines USING (item) WHERE check_dte <= DATE '2016-12-31' GROUP BY 1, 2
),
curve AS (
  SELECT a.first, a.age, a.submitted, coalesce(r.cash, 0)::DECIMAL(38,2) AS cash
  FROM ages a LEFT JOIN received r ON a.first = r.first AND a.age = r.age
)
SELECT strftime(first, '%Y%m') AS cohort, age::INT AS age, submitted, cash,
  sum(cash) OVER (PARTITION BY first ORDER BY age)::DECIMAL(38,2) AS cash_to_date,
  (sum(cash) OVER (PARTITION BY first ORDER BY age))::DOUBLE / nullif(submitted, 0)::DOUBLE AS collected
FROM curve
