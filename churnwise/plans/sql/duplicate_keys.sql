SELECT CAST(COUNT(*) - COUNT(DISTINCT s.customer_id) AS BIGINT) AS duplicate_customer_ids
FROM subscribers s
JOIN accounts a ON s.customer_id = a.customer_id
JOIN services v ON s.customer_id = v.customer_id
JOIN churn_status c ON s.customer_id = c.customer_id
