SELECT customer_id, model, churn_probability,
       CASE WHEN churn_probability >= 0.66 THEN 'High'
            WHEN churn_probability >= 0.33 THEN 'Medium'
            WHEN churn_probability IS NOT NULL THEN 'Low' END AS risk_level
FROM holdout_predictions
