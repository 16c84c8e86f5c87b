SELECT s.customer_id,
       CASE WHEN s.partner = 'Yes' THEN 1 ELSE 0 END AS partner,
       CASE WHEN s.dependents = 'Yes' THEN 1 ELSE 0 END AS dependents,
       CASE WHEN v.phone_service = 'Yes' THEN 1 ELSE 0 END AS phone_service,
       CASE WHEN a.paperless_billing = 'Yes' THEN 1 ELSE 0 END AS paperless_billing,
       CASE WHEN c.churn = 'Yes' THEN 1 ELSE 0 END AS churn_binary
FROM subscribers s
JOIN accounts a ON s.customer_id = a.customer_id
JOIN services v ON s.customer_id = v.customer_id
JOIN churn_status c ON s.customer_id = c.customer_id
