-- Revaluation totals per snapshot and agent account.
WITH r AS (
  SELECT snapshot_date, ta_acct, proc_fee, m2m, m2m - proc_fee AS reval FROM (
    SELECT *,
      CASE WHEN job = 5001 AND proc_fee_pct = 10 AND v > 20000
           THEN CAST(2000 + (v - 20000) * CAST(0.05 AS DECIMAL(3,2)) AS DECIMAL(38,12))
           ELSE CAST(v * proc_fee_pct * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(38,12))
      END AS m2m
    FROM (SELECT *, CAST(shares AS DECIMAL(19,4)) * CAST(strike AS DECIMAL(19,4)) AS v FROM pel_pending) p
    WHERE proc_fee > 0
  ) t
)
SELECT snapshot_date, ta_acct, count(*) AS items, CAST(sum(proc_fee) AS DECIMAL(38,2)) AS proc_fee,
  CAST(coalesce(sum(m2m), 0) AS DECIMAL(38,12)) AS m2m, CAST(coalesce(sum(reval), 0) AS DECIMAL(38,12)) AS reval,
  count(*) FILTER (WHERE m2m IS NULL) AS no_m2m
FROM r GROUP BY snapshot_date, ta_acct
