-- Revaluation of pending processing fees at every snapshot.
SELECT snapshot_date, job, lt, case_number, report_no, ta_acct, sub_dte, shares, strike, proc_fee_pct, proc_fee,
       m2m, CAST(m2m - proc_fee AS DECIMAL(38,12)) AS reval
FROM (
  SELECT *,
    CASE WHEN job = 5001 AND proc_fee_pct = 10 AND v > 20000
         THEN CAST(2000 + (v - 20000) * CAST(0.05 AS DECIMAL(3,2)) AS DECIMAL(38,12))
         ELSE CAST(v * proc_fee_pct * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,12))
    END AS m2m
  FROM (SELECT *, CAST(shares AS DECIMAL(19,4)) * CAST(strike AS DECIMAL(19,4)) AS v FROM pel_pending) p
  WHERE proc_fee > 0
) t
