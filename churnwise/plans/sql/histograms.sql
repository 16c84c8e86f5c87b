WITH w AS (
  SELECT CAST(s.tenure AS DOUBLE) AS tenure, a.monthly_charges, a.total_charges
  FROM subscribers s
JOIN accounts a ON s.customer_id = a.customer_id
JOIN services v ON s.customer_id = v.customer_id
JOIN churn_status c ON s.customer_id = c.customer_id
), v AS (
  SELECT 'tenure' AS column_name, tenure AS x FROM w WHERE tenure IS NOT NULL
  UNION ALL SELECT 'monthly_charges', monthly_charges FROM w WHERE monthly_charges IS NOT NULL
  UNION ALL SELECT 'total_charges', total_charges FROM w WHERE total_charges IS NOT NULL
), r AS (
  SELECT column_name,
         CASE WHEN MIN(x) = MAX(x) THEN MIN(x) - 0.5 ELSE MIN(x) END AS lo,
         CASE WHEN MIN(x) = MAX(x) THEN MAX(x) + 0.5 ELSE MAX(x) END AS hi
  FROM v GROUP BY column_name
), g AS (
  SELECT r.column_name, r.lo, (r.hi - r.lo) / 30 AS w, b.bin
  FROM r CROSS JOIN (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 31)) b
), e AS (
  SELECT column_name, bin, lo + (bin - 1) * w AS bin_start, lo + bin * w AS bin_end FROM g
)
SELECT e.column_name, e.bin, e.bin_start, e.bin_end,
       CAST((SELECT COUNT(*) FROM v WHERE v.column_name = e.column_name
              AND v.x >= e.bin_start AND (v.x < e.bin_end OR e.bin = 30)) AS BIGINT) AS count
FROM e
ORDER BY e.column_name, e.bin
