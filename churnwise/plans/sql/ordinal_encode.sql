SELECT customer_id, contract,
       CASE contract WHEN 'Month-to-month' THEN 0 WHEN 'One year' THEN 1 WHEN 'Two year' THEN 2 END AS contract_ordinal
FROM accounts
