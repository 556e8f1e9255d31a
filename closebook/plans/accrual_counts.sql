-- Accrual-listed items per snapshot, class and flags.
SELECT snapshot_date, tatype, boi, divs_only, count(*) AS rows FROM (SELECT snapshot_date, job, lt, report_no, boi, divs_only, tatype FROM (
  SELECT snapshot_date, job, lt, report_no,
    CASE WHEN boi_fee > 0 THEN 'Yes' ELSE 'No' END AS boi,
    CASE WHEN item_type = 'A' THEN 'Yes' ELSE 'No' END AS divs_only,
    CASE WHEN ta = 'AT&T/Keane Direct' AND job = 5001 THEN 'PEL_ATT'
         WHEN ta = 'AT&T/Keane Direct' AND job IS DISTINCT FROM 5001 AND job IS DISTINCT FROM 5012 THEN 'PEL_KD'
         WHEN ta = 'Wells Fargo' THEN 'PEL_WF'
         ELSE 'n/a' END AS tatype
  FROM pel_pending
  UNION ALL
  SELECT snapshot_date, job, lt, report_no, 'n/a', 'n/a',
    CASE WHEN job IN (996005, 996020, 996045, 996954) THEN 'MOR_ATT' ELSE 'n/a' END
  FROM mor_pending
) t WHERE tatype <> 'n/a') a GROUP BY ALL
