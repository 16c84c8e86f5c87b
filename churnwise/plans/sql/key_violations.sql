WITH all_rows AS (
  SELECT 'subscribers' AS table_name, customer_id FROM subscribers
  UNION ALL SELECT 'accounts', customer_id FROM accounts
  UNION ALL SELECT 'services', customer_id FROM services
  UNION ALL SELECT 'churn_status', customer_id FROM churn_status
), counts AS (
  SELECT table_name, customer_id, COUNT(*) AS n FROM all_rows GROUP BY table_name, customer_id
)
SELECT table_name, customer_id,
       CASE WHEN customer_id IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS violation,
       CAST(n AS BIGINT) AS occurrences
FROM counts WHERE customer_id IS NULL OR n > 1
UNION ALL
SELECT table_name, customer_id, 'orphan' AS violation, CAST(n AS BIGINT) AS occurrences
FROM counts
WHERE table_name <> 'subscribers' AND customer_id IS NOT NULL
  AND customer_id NOT IN (SELECT customer_id FROM subscribers WHERE customer_id IS NOT NULL)
