WITH w AS (
  SELECT a.contract, v.internet_service, a.payment_method, v.tech_support, a.paperless_billing, c.churn
  FROM subscribers s
JOIN accounts a ON s.customer_id = a.customer_id
JOIN services v ON s.customer_id = v.customer_id
JOIN churn_status c ON s.customer_id = c.customer_id
), l AS (
  SELECT 'contract' AS column_name, contract AS level, churn FROM w
  UNION ALL SELECT 'internet_service', internet_service, churn FROM w
  UNION ALL SELECT 'payment_method', payment_method, churn FROM w
  UNION ALL SELECT 'tech_support', tech_support, churn FROM w
  UNION ALL SELECT 'paperless_billing', paperless_billing, churn FROM w
)
SELECT column_name, level,
       100.0::DOUBLE * COUNT(*) FILTER (WHERE churn = 'Yes') / COUNT(*) AS churn_rate_pct
FROM l WHERE level IS NOT NULL
GROUP BY column_name, level
ORDER BY column_name, churn_rate_pct DESC, level
