SELECT s.customer_id, s.gender, s.senior_citizen, s.partner, s.dependents, s.tenure,
       a.contract, a.paperless_billing, a.payment_method, a.monthly_charges, a.total_charges,
       v.phone_service, v.multiple_lines, v.internet_service, v.online_security, v.online_backup,
       v.device_protection, v.tech_support, v.streaming_tv, v.streaming_movies, c.churn
FROM subscribers s
JOIN accounts a ON s.customer_id = a.customer_id
JOIN services v ON s.customer_id = v.customer_id
JOIN churn_status c ON s.customer_id = c.customer_id
