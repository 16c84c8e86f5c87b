SELECT customerID AS customer_id, gender, SeniorCitizen AS senior_citizen, Partner AS partner,
       Dependents AS dependents, tenure
FROM subscriber_extract
