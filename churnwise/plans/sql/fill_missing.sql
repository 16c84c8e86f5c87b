SELECT customer_id, contract, paperless_billing, payment_method, monthly_charges,
       COALESCE(total_charges, 0.0) AS total_charges
FROM accounts
