SELECT s.customer_id, s.tenure, a.monthly_charges, a.total_charges,
       CASE WHEN s.tenure > 0 THEN COALESCE(a.total_charges, 0.0) / s.tenure ELSE a.monthly_charges END AS avg_monthly_spend_ratio
FROM subscribers s JOIN accounts a ON s.customer_id = a.customer_id
