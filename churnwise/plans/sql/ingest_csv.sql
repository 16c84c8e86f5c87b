SELECT customerID, gender, SeniorCitizen, Partner, Dependents, tenure, PhoneService,
       MultipleLines, InternetService, OnlineSecurity, OnlineBackup, DeviceProtection,
       TechSupport, StreamingTV, StreamingMovies, Contract, PaperlessBilling, PaymentMethod,
       MonthlyCharges,
       CASE WHEN regexp_full_match(regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(TotalCharges, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS TotalCharges,
       Churn
FROM subscriber_extract
