WITH w AS (
  SELECT row_number() OVER () AS rid, CAST(s.tenure AS DOUBLE) AS tenure, a.monthly_charges, a.total_charges,
         CASE WHEN c.churn = 'Yes' THEN 1.0 ELSE 0.0 END AS churn_binary
  FROM subscribers s
JOIN accounts a ON s.customer_id = a.customer_id
JOIN services v ON s.customer_id = v.customer_id
JOIN churn_status c ON s.customer_id = c.customer_id
), u AS (
  SELECT rid, name, x FROM w
  UNPIVOT INCLUDE NULLS (x FOR name IN (tenure, monthly_charges, total_charges, churn_binary))
), p AS (
  SELECT a.name AS column_a, b.name AS column_b,
         CASE WHEN count(*) FILTER (WHERE a.x IS NOT NULL AND b.x IS NOT NULL) >= 2
                   AND min(a.x) FILTER (WHERE b.x IS NOT NULL) <> max(a.x) FILTER (WHERE b.x IS NOT NULL)
                   AND min(b.x) FILTER (WHERE a.x IS NOT NULL) <> max(b.x) FILTER (WHERE a.x IS NOT NULL)
              THEN corr(b.x, a.x) END AS correlation
  FROM u a JOIN u b ON a.rid = b.rid
  GROUP BY a.name, b.name
), m AS (
  SELECT column_a, column_b,
         CASE WHEN column_a = column_b AND correlation IS NOT NULL THEN 1.0 ELSE correlation END AS correlation
  FROM p
)
SELECT column_a, column_b, correlation FROM m
