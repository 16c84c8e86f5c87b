SELECT s.customer_id,
       CASE WHEN s.tenure < 12 AND a.contract = 'Month-to-month' AND v.tech_support = 'No' THEN 1 ELSE 0 END AS combined_risk_flag
FROM subscribers s
JOIN accounts a ON s.customer_id = a.customer_id
JOIN services v ON s.customer_id = v.customer_id
