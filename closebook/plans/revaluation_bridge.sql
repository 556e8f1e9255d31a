-- Movement of revalued fees per month-end and job, split by cause.
WITH cal AS (SELECT snapshot_date, row_number() OVER (ORDER BY snapshot_date) AS n FROM (SELECT DISTINCT snapshot_date FROM pel_pending)),
fee_rows AS (
  SELECT n, job, CASE WHEN regexp_full_match(lt, '[0-9]+') THEN coalesce(nullif(ltrim(lt, '0'), ''), '0') ELSE lt END AS item, shares, strike, proc_fee_pct, CASE WHEN job = 5001 AND proc_fee_pct = 10 AND shares::DECIMAL(19,4) * strike::DECIMAL(19,4) > 20000
    THEN 2000 + (shares::DECIMAL(19,4) * strike::DECIMAL(19,4) - 20000)::DECIMAL(28,8) * 0.05
    ELSE (shares::DECIMAL(19,4) * strike::DECIMAL(19,4))::DECIMAL(28,8) * proc_fee_pct::DECIMAL(5,2) * 0.01 END::DECIMAL(38,12) AS worth
  FROM pel_pending JOIN cal USING (snapshot_date) WHERE proc_fee > 0
),
items AS (SELECT item, n, max(strike) AS strike FROM fee_rows WHERE item IS NOT NULL GROUP BY ALL),
here AS (
  SELECT r.n, job, sum(worth) AS closing, sum(worth) FILTER (WHERE r.item IS NOT NULL AND p.item IS NULL) AS entered
  FROM fee_rows r LEFT JOIN items p ON p.item = r.item AND p.n = r.n - 1 GROUP BY r.n, job
),
earlier AS (
  SELECT r.n + 1 AS n, job, sum(worth) AS opening, sum(worth) FILTER (WHERE r.item IS NOT NULL AND s.item IS NULL) AS departed,
    sum((CASE WHEN job = 5001 AND proc_fee_pct = 10 AND shares::DECIMAL(19,4) * s.strike::DECIMAL(19,4) > 20000
    THEN 2000 + (shares::DECIMAL(19,4) * s.strike::DECIMAL(19,4) - 20000)::DECIMAL(28,8) * 0.05
    ELSE (shares::DECIMAL(19,4) * s.strike::DECIMAL(19,4))::DECIMAL(28,8) * proc_fee_pct::DECIMAL(5,2) * 0.01 END::DECIMAL(38,12)) - worth) FILTER (WHERE s.item IS NOT NULL) AS price
  FROM fee_rows r LEFT JOIN items s ON s.item = r.item AND s.n = r.n + 1 GROUP BY r.n, job
),
joined AS (
  SELECT coalesce(h.n, e.n) AS n, CASE WHEN h.n IS NULL THEN e.job ELSE h.job END AS job, coalesce(opening, 0)::DECIMAL(38,12) AS opening,
    coalesce(entered, 0)::DECIMAL(38,12) AS entered, coalesce(departed, 0)::DECIMAL(38,12) AS departed,
    coalesce(price, 0)::DECIMAL(38,12) AS price, coalesce(closing, 0)::DECIMAL(38,12) AS closing
  FROM here h FULL JOIN earlier e ON h.n = e.n AND h.job IS NOT DISTINCT FROM e.job
)
SELECT snapshot_date, job, opening, entered, departed, price,
  (closing - opening - entered + departed - price)::DECIMAL(38,12) AS other, closing
FROM joined JOIN cal USING (n)
