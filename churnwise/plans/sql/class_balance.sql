WITH n AS (
  SELECT CAST(COUNT(*) AS BIGINT) AS n,
         CAST(COUNT(*) FILTER (WHERE c.churn = 'Yes') AS BIGINT) AS c1
  FROM subscribers s
  JOIN accounts a ON s.customer_id = a.customer_id
  JOIN services v ON s.customer_id = v.customer_id
  JOIN churn_status c ON s.customer_id = c.customer_id
), q AS (
  SELECT n, c1, n - c1 AS c0, n - (n + 4) // 5 AS n_train FROM n
), f AS (
  SELECT *, (n_train * c0) // n AS f0, (n_train * c1) // n AS f1,
            (n_train * c0) % n AS r0, (n_train * c1) % n AS r1 FROM q
), t AS (
  SELECT n_train,
         f0 + CASE WHEN n_train - f0 - f1 > 0 AND r0 > r1 THEN 1 ELSE 0 END AS t0,
         f1 + CASE WHEN n_train - f0 - f1 > 0 AND r1 >= r0 THEN 1 ELSE 0 END AS t1
  FROM f
)
SELECT 'before_oversampling' AS stage, 0 AS churn_binary, t0 AS rows, round(t0 / n_train, 3) AS share FROM t
UNION ALL SELECT 'before_oversampling', 1, t1, round(t1 / n_train, 3) FROM t
UNION ALL SELECT 'after_oversampling', 0, greatest(t0, t1), 0.5 FROM t
UNION ALL SELECT 'after_oversampling', 1, greatest(t0, t1), 0.5 FROM t
