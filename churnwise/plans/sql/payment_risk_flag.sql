SELECT customer_id,
       CASE WHEN payment_method IN ('Electronic check', 'Mailed check') THEN 1 ELSE 0 END AS payment_risk_flag
FROM accounts
