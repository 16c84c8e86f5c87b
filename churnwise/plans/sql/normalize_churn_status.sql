SELECT customerID AS customer_id, Churn AS churn
FROM subscriber_extract
