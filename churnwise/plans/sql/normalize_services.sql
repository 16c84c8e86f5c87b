SELECT customerID AS customer_id, PhoneService AS phone_service, MultipleLines AS multiple_lines,
       InternetService AS internet_service, OnlineSecurity AS online_security,
       OnlineBackup AS online_backup, DeviceProtection AS device_protection,
       TechSupport AS tech_support, StreamingTV AS streaming_tv, StreamingMovies AS streaming_movies
FROM subscriber_extract
