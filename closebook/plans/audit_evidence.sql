-- Supporting records of the audit cases of 2016; a case without any gives one row of nulls.
WITH cases AS (
  SELECT 'PEL' AS source, CASE WHEN regexp_full_match(lt, '[0-9]+') THEN coalesce(nullif(ltrim(lt, '0'), ''), '0') ELSE lt END AS id, submittal_dte FROM pel_submittals WHERE rev_amt > 1000
  UNION ALL SELECT 'MOR', CASE WHEN regexp_full_match(lt, '[0-9]+') THEN coalesce(nullif(ltrim(lt, '0'), ''), '0') ELSE lt END, submittal_dte FROM mor_submittals WHERE rev_amt > 1000
  UNION ALL SELECT 'Location', case_number, submittal_dte FROM lcs_submittals_all
    WHERE submittal_type = 'LCS Submittal' AND rev_amt > 5000 AND line_of_bus IS DISTINCT FROM 'Banking'
),
known AS (
  SELECT DISTINCT source, id FROM cases
  WHERE year(submittal_dte) = 2016 AND date_diff('day', submittal_dte, last_day(submittal_dte)) < 6
),
evidence AS (
  SELECT 'PEL' AS source, CASE WHEN regexp_full_match(lt, '[0-9]+') THEN coalesce(nullif(ltrim(lt, '0'), ''), '0') ELSE lt END AS id, 'pel_pending' AS evidence, snapshot_date AS date, proc_fee + boi_fee + div_fee AS amount FROM pel_pending
  UNION ALL SELECT 'PEL', CASE WHEN regexp_full_match(lt, '[0-9]+') THEN coalesce(nullif(ltrim(lt, '0'), ''), '0') ELSE lt END, 'pel_checks', CASE WHEN regexp_full_match(check_date, '[0-9]{8}') THEN try_strptime(check_date, '%Y%m%d')
              WHEN regexp_full_match(check_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(check_date, '%Y-%m-%d')
              WHEN regexp_full_match(check_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(check_date, '%m/%d/%Y') END::DATE, cash_boi_fee + cash_proc_fee + div_proc_fee FROM pel_checks
  UNION ALL SELECT 'MOR', CASE WHEN regexp_full_match(lt, '[0-9]+') THEN coalesce(nullif(ltrim(lt, '0'), ''), '0') ELSE lt END, 'mor_pending', snapshot_date, NULL FROM mor_pending
  UNION ALL SELECT 'Location', case_number, 'pel_submittals', submittal_dte, rev_amt FROM pel_submittals
  UNION ALL SELECT 'Location', case_number, 'mor_submittals', submittal_dte, rev_amt FROM mor_submittals
)
SELECT k.source, k.id, e.evidence, e.date, e.amount::DECIMAL(20,2) AS amount
FROM known k LEFT JOIN evidence e ON k.source = e.source AND k.id = e.id
