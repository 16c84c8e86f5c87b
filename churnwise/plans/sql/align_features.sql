WITH raw AS (
  SELECT row_number() OVER () AS rid, request_id, customer_id, payload,
         json_valid(payload) AS ok,
         CASE WHEN json_valid(payload) THEN json_type(payload) END AS top,
         CASE WHEN json_valid(payload) THEN json_type(payload, '$.tenure') END AS t_tenure,
         CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.tenure') END AS s_tenure,
         CASE WHEN json_valid(payload) THEN json_type(payload, '$.monthly_charges') END AS t_monthly_charges,
         CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.monthly_charges') END AS s_monthly_charges,
         CASE WHEN json_valid(payload) THEN json_type(payload, '$.total_charges') END AS t_total_charges,
         CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.total_charges') END AS s_total_charges,
         CASE WHEN json_valid(payload) THEN json_type(payload, '$.contract_ordinal') END AS t_contract_ordinal,
         CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.contract_ordinal') END AS s_contract_ordinal,
         CASE WHEN json_valid(payload) THEN json_type(payload, '$.senior_citizen') END AS t_senior_citizen,
         CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.senior_citizen') END AS s_senior_citizen,
         CASE WHEN json_valid(payload) THEN json_type(payload, '$.partner') END AS t_partner,
         CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.partner') END AS s_partner,
         CASE WHEN json_valid(payload) THEN json_type(payload, '$.dependents') END AS t_dependents,
         CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.dependents') END AS s_dependents,
         CASE WHEN json_valid(payload) THEN json_type(payload, '$.phone_service') END AS t_phone_service,
         CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.phone_service') END AS s_phone_service,
         CASE WHEN json_valid(payload) THEN json_type(payload, '$.paperless_billing') END AS t_paperless_billing,
         CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.paperless_billing') END AS s_paperless_billing,
         CASE WHEN json_valid(payload) THEN json_type(payload, '$.gender') END AS t_gender,
         CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.gender') END AS s_gender,
         CASE WHEN json_valid(payload) THEN json_type(payload, '$.multiple_lines') END AS t_multiple_lines,
         CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.multiple_lines') END AS s_multiple_lines,
         CASE WHEN json_valid(payload) THEN json_type(payload, '$.internet_service') END AS t_internet_service,
         CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.internet_service') END AS s_internet_service,
         CASE WHEN json_valid(payload) THEN json_type(payload, '$.payment_method') END AS t_payment_method,
         CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.payment_method') END AS s_payment_method,
         CASE WHEN json_valid(payload) THEN json_type(payload, '$.online_security') END AS t_online_security,
         CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.online_security') END AS s_online_security,
         CASE WHEN json_valid(payload) THEN json_type(payload, '$.online_backup') END AS t_online_backup,
         CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.online_backup') END AS s_online_backup,
         CASE WHEN json_valid(payload) THEN json_type(payload, '$.device_protection') END AS t_device_protection,
         CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.device_protection') END AS s_device_protection,
         CASE WHEN json_valid(payload) THEN json_type(payload, '$.tech_support') END AS t_tech_support,
         CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.tech_support') END AS s_tech_support,
         CASE WHEN json_valid(payload) THEN json_type(payload, '$.streaming_tv') END AS t_streaming_tv,
         CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.streaming_tv') END AS s_streaming_tv,
         CASE WHEN json_valid(payload) THEN json_type(payload, '$.streaming_movies') END AS t_streaming_movies,
         CASE WHEN json_valid(payload) THEN json_extract_string(payload, '$.streaming_movies') END AS s_streaming_movies
  FROM score_requests
),
typed AS (
  SELECT *,
         CASE WHEN t_tenure IS NULL OR t_tenure = 'NULL' THEN 0.0 WHEN t_tenure = 'BOOLEAN' THEN CASE WHEN s_tenure = 'true' THEN 1.0 ELSE 0.0 END WHEN t_tenure IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CASE WHEN isfinite(TRY_CAST(s_tenure AS DOUBLE)) THEN TRY_CAST(s_tenure AS DOUBLE) END WHEN t_tenure = 'VARCHAR' THEN CASE WHEN regexp_full_match(regexp_replace(s_tenure, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CASE WHEN isfinite(TRY_CAST(regexp_replace(s_tenure, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(s_tenure, '^\s+|\s+$', '', 'g') AS DOUBLE) END END END AS v_tenure,
         CASE WHEN t_monthly_charges IS NULL OR t_monthly_charges = 'NULL' THEN 0.0 WHEN t_monthly_charges = 'BOOLEAN' THEN CASE WHEN s_monthly_charges = 'true' THEN 1.0 ELSE 0.0 END WHEN t_monthly_charges IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CASE WHEN isfinite(TRY_CAST(s_monthly_charges AS DOUBLE)) THEN TRY_CAST(s_monthly_charges AS DOUBLE) END WHEN t_monthly_charges = 'VARCHAR' THEN CASE WHEN regexp_full_match(regexp_replace(s_monthly_charges, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CASE WHEN isfinite(TRY_CAST(regexp_replace(s_monthly_charges, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(s_monthly_charges, '^\s+|\s+$', '', 'g') AS DOUBLE) END END END AS v_monthly_charges,
         CASE WHEN t_total_charges IS NULL OR t_total_charges = 'NULL' THEN 0.0 WHEN t_total_charges = 'BOOLEAN' THEN CASE WHEN s_total_charges = 'true' THEN 1.0 ELSE 0.0 END WHEN t_total_charges IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CASE WHEN isfinite(TRY_CAST(s_total_charges AS DOUBLE)) THEN TRY_CAST(s_total_charges AS DOUBLE) END WHEN t_total_charges = 'VARCHAR' THEN CASE WHEN regexp_full_match(regexp_replace(s_total_charges, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN CASE WHEN isfinite(TRY_CAST(regexp_replace(s_total_charges, '^\s+|\s+$', '', 'g') AS DOUBLE)) THEN TRY_CAST(regexp_replace(s_total_charges, '^\s+|\s+$', '', 'g') AS DOUBLE) END END END AS v_total_charges,
         CASE WHEN t_contract_ordinal IS NULL OR t_contract_ordinal = 'NULL' THEN 0 WHEN t_contract_ordinal = 'BOOLEAN' THEN CASE WHEN s_contract_ordinal = 'true' THEN 1 ELSE 0 END WHEN t_contract_ordinal IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(TRUNC(TRY_CAST(s_contract_ordinal AS DOUBLE)) AS INTEGER) WHEN t_contract_ordinal = 'VARCHAR' THEN CASE WHEN regexp_full_match(regexp_replace(s_contract_ordinal, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(s_contract_ordinal, '^\s+|\s+$', '', 'g') AS INTEGER) END END AS v_contract_ordinal,
         CASE WHEN t_senior_citizen IS NULL OR t_senior_citizen = 'NULL' THEN 0 WHEN t_senior_citizen = 'BOOLEAN' THEN CASE WHEN s_senior_citizen = 'true' THEN 1 ELSE 0 END WHEN t_senior_citizen IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(TRUNC(TRY_CAST(s_senior_citizen AS DOUBLE)) AS INTEGER) WHEN t_senior_citizen = 'VARCHAR' THEN CASE WHEN regexp_full_match(regexp_replace(s_senior_citizen, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(s_senior_citizen, '^\s+|\s+$', '', 'g') AS INTEGER) END END AS v_senior_citizen,
         CASE WHEN t_partner IS NULL OR t_partner = 'NULL' THEN 0 WHEN t_partner = 'BOOLEAN' THEN CASE WHEN s_partner = 'true' THEN 1 ELSE 0 END WHEN t_partner IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(TRUNC(TRY_CAST(s_partner AS DOUBLE)) AS INTEGER) WHEN t_partner = 'VARCHAR' THEN CASE WHEN regexp_full_match(regexp_replace(s_partner, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(s_partner, '^\s+|\s+$', '', 'g') AS INTEGER) END END AS v_partner,
         CASE WHEN t_dependents IS NULL OR t_dependents = 'NULL' THEN 0 WHEN t_dependents = 'BOOLEAN' THEN CASE WHEN s_dependents = 'true' THEN 1 ELSE 0 END WHEN t_dependents IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(TRUNC(TRY_CAST(s_dependents AS DOUBLE)) AS INTEGER) WHEN t_dependents = 'VARCHAR' THEN CASE WHEN regexp_full_match(regexp_replace(s_dependents, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(s_dependents, '^\s+|\s+$', '', 'g') AS INTEGER) END END AS v_dependents,
         CASE WHEN t_phone_service IS NULL OR t_phone_service = 'NULL' THEN 0 WHEN t_phone_service = 'BOOLEAN' THEN CASE WHEN s_phone_service = 'true' THEN 1 ELSE 0 END WHEN t_phone_service IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(TRUNC(TRY_CAST(s_phone_service AS DOUBLE)) AS INTEGER) WHEN t_phone_service = 'VARCHAR' THEN CASE WHEN regexp_full_match(regexp_replace(s_phone_service, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(s_phone_service, '^\s+|\s+$', '', 'g') AS INTEGER) END END AS v_phone_service,
         CASE WHEN t_paperless_billing IS NULL OR t_paperless_billing = 'NULL' THEN 0 WHEN t_paperless_billing = 'BOOLEAN' THEN CASE WHEN s_paperless_billing = 'true' THEN 1 ELSE 0 END WHEN t_paperless_billing IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN TRY_CAST(TRUNC(TRY_CAST(s_paperless_billing AS DOUBLE)) AS INTEGER) WHEN t_paperless_billing = 'VARCHAR' THEN CASE WHEN regexp_full_match(regexp_replace(s_paperless_billing, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(s_paperless_billing, '^\s+|\s+$', '', 'g') AS INTEGER) END END AS v_paperless_billing
  FROM raw
), checked AS (
  SELECT *,
         CASE WHEN payload IS NULL OR NOT ok THEN 'payload is missing or not valid JSON'
              WHEN top <> 'OBJECT' THEN 'payload is not a JSON object'
              WHEN concat_ws(', ', CASE WHEN v_tenure IS NULL THEN 'tenure' END, CASE WHEN v_monthly_charges IS NULL THEN 'monthly_charges' END, CASE WHEN v_total_charges IS NULL THEN 'total_charges' END, CASE WHEN v_contract_ordinal IS NULL THEN 'contract_ordinal' END, CASE WHEN v_senior_citizen IS NULL THEN 'senior_citizen' END, CASE WHEN v_partner IS NULL THEN 'partner' END, CASE WHEN v_dependents IS NULL THEN 'dependents' END, CASE WHEN v_phone_service IS NULL THEN 'phone_service' END, CASE WHEN v_paperless_billing IS NULL THEN 'paperless_billing' END) <> '' THEN 'unparsable value for: ' || concat_ws(', ', CASE WHEN v_tenure IS NULL THEN 'tenure' END, CASE WHEN v_monthly_charges IS NULL THEN 'monthly_charges' END, CASE WHEN v_total_charges IS NULL THEN 'total_charges' END, CASE WHEN v_contract_ordinal IS NULL THEN 'contract_ordinal' END, CASE WHEN v_senior_citizen IS NULL THEN 'senior_citizen' END, CASE WHEN v_partner IS NULL THEN 'partner' END, CASE WHEN v_dependents IS NULL THEN 'dependents' END, CASE WHEN v_phone_service IS NULL THEN 'phone_service' END, CASE WHEN v_paperless_billing IS NULL THEN 'paperless_billing' END)
         END AS error
  FROM typed
), parsed AS (
  SELECT rid, request_id, customer_id,
         CASE WHEN error IS NULL THEN v_tenure END AS tenure,
         CASE WHEN error IS NULL THEN v_monthly_charges END AS monthly_charges,
         CASE WHEN error IS NULL THEN v_total_charges END AS total_charges,
         CASE WHEN error IS NULL THEN v_contract_ordinal END AS contract_ordinal,
         CASE WHEN error IS NULL THEN v_senior_citizen END AS senior_citizen,
         CASE WHEN error IS NULL THEN v_partner END AS partner,
         CASE WHEN error IS NULL THEN v_dependents END AS dependents,
         CASE WHEN error IS NULL THEN v_phone_service END AS phone_service,
         CASE WHEN error IS NULL THEN v_paperless_billing END AS paperless_billing,
         CASE WHEN t_gender = 'VARCHAR' THEN s_gender END AS str_gender,
         CASE WHEN t_multiple_lines = 'VARCHAR' THEN s_multiple_lines END AS str_multiple_lines,
         CASE WHEN t_internet_service = 'VARCHAR' THEN s_internet_service END AS str_internet_service,
         CASE WHEN t_payment_method = 'VARCHAR' THEN s_payment_method END AS str_payment_method,
         CASE WHEN t_online_security = 'VARCHAR' THEN s_online_security END AS str_online_security,
         CASE WHEN t_online_backup = 'VARCHAR' THEN s_online_backup END AS str_online_backup,
         CASE WHEN t_device_protection = 'VARCHAR' THEN s_device_protection END AS str_device_protection,
         CASE WHEN t_tech_support = 'VARCHAR' THEN s_tech_support END AS str_tech_support,
         CASE WHEN t_streaming_tv = 'VARCHAR' THEN s_streaming_tv END AS str_streaming_tv,
         CASE WHEN t_streaming_movies = 'VARCHAR' THEN s_streaming_movies END AS str_streaming_movies,
         CASE WHEN t_gender IS NOT NULL AND t_gender <> 'NULL' THEN s_gender END AS text_gender,
         CASE WHEN t_multiple_lines IS NOT NULL AND t_multiple_lines <> 'NULL' THEN s_multiple_lines END AS text_multiple_lines,
         CASE WHEN t_internet_service IS NOT NULL AND t_internet_service <> 'NULL' THEN s_internet_service END AS text_internet_service,
         CASE WHEN t_payment_method IS NOT NULL AND t_payment_method <> 'NULL' THEN s_payment_method END AS text_payment_method,
         CASE WHEN t_online_security IS NOT NULL AND t_online_security <> 'NULL' THEN s_online_security END AS text_online_security,
         CASE WHEN t_online_backup IS NOT NULL AND t_online_backup <> 'NULL' THEN s_online_backup END AS text_online_backup,
         CASE WHEN t_device_protection IS NOT NULL AND t_device_protection <> 'NULL' THEN s_device_protection END AS text_device_protection,
         CASE WHEN t_tech_support IS NOT NULL AND t_tech_support <> 'NULL' THEN s_tech_support END AS text_tech_support,
         CASE WHEN t_streaming_tv IS NOT NULL AND t_streaming_tv <> 'NULL' THEN s_streaming_tv END AS text_streaming_tv,
         CASE WHEN t_streaming_movies IS NOT NULL AND t_streaming_movies <> 'NULL' THEN s_streaming_movies END AS text_streaming_movies,
         error
  FROM checked
), fx AS (
  SELECT rid, request_id, customer_id, error,
         COALESCE(CAST(senior_citizen AS DOUBLE), 0.0) AS "senior_citizen",
         COALESCE(CAST(partner AS DOUBLE), 0.0) AS "partner",
         COALESCE(CAST(dependents AS DOUBLE), 0.0) AS "dependents",
         COALESCE(tenure, 0.0) AS "tenure",
         COALESCE(CAST(paperless_billing AS DOUBLE), 0.0) AS "paperless_billing",
         COALESCE(monthly_charges, 0.0) AS "monthly_charges",
         COALESCE(total_charges, 0.0) AS "total_charges",
         COALESCE(CAST(phone_service AS DOUBLE), 0.0) AS "phone_service",
         COALESCE(CAST((CASE WHEN lower(text_online_security) IN ('yes', '1', 'true') THEN 1 ELSE 0 END) + (CASE WHEN lower(text_online_backup) IN ('yes', '1', 'true') THEN 1 ELSE 0 END) + (CASE WHEN lower(text_device_protection) IN ('yes', '1', 'true') THEN 1 ELSE 0 END) + (CASE WHEN lower(text_tech_support) IN ('yes', '1', 'true') THEN 1 ELSE 0 END) + (CASE WHEN lower(text_streaming_tv) IN ('yes', '1', 'true') THEN 1 ELSE 0 END) + (CASE WHEN lower(text_streaming_movies) IN ('yes', '1', 'true') THEN 1 ELSE 0 END) AS DOUBLE), 0.0) AS "total_services",
         COALESCE(CASE WHEN tenure > 0 THEN total_charges / tenure ELSE monthly_charges END, 0.0) AS "avg_monthly_spend_ratio",
         COALESCE(CASE WHEN tenure < 12 AND contract_ordinal = 0 AND lower(COALESCE(text_tech_support, 'No')) IN ('no', '0') THEN 1.0 ELSE 0.0 END, 0.0) AS "combined_risk_flag",
         COALESCE(CASE WHEN str_payment_method IN ('Electronic check', 'Mailed check') THEN 1.0 ELSE 0.0 END, 0.0) AS "payment_risk_flag",
         COALESCE(CAST(contract_ordinal AS DOUBLE), 0.0) AS "contract_ordinal",
         CASE WHEN str_gender = 'Male' THEN 1.0 ELSE 0.0 END AS "gender_Male",
         CASE WHEN str_multiple_lines = 'No phone service' THEN 1.0 ELSE 0.0 END AS "multiple_lines_No phone service",
         CASE WHEN str_multiple_lines = 'Yes' THEN 1.0 ELSE 0.0 END AS "multiple_lines_Yes",
         CASE WHEN str_internet_service = 'Fiber optic' THEN 1.0 ELSE 0.0 END AS "internet_service_Fiber optic",
         CASE WHEN str_internet_service = 'No' THEN 1.0 ELSE 0.0 END AS "internet_service_No",
         CASE WHEN str_online_security = 'No internet service' THEN 1.0 ELSE 0.0 END AS "online_security_No internet service",
         CASE WHEN str_online_security = 'Yes' THEN 1.0 ELSE 0.0 END AS "online_security_Yes",
         CASE WHEN str_online_backup = 'No internet service' THEN 1.0 ELSE 0.0 END AS "online_backup_No internet service",
         CASE WHEN str_online_backup = 'Yes' THEN 1.0 ELSE 0.0 END AS "online_backup_Yes",
         CASE WHEN str_device_protection = 'No internet service' THEN 1.0 ELSE 0.0 END AS "device_protection_No internet service",
         CASE WHEN str_device_protection = 'Yes' THEN 1.0 ELSE 0.0 END AS "device_protection_Yes",
         CASE WHEN str_tech_support = 'No internet service' THEN 1.0 ELSE 0.0 END AS "tech_support_No internet service",
         CASE WHEN str_tech_support = 'Yes' THEN 1.0 ELSE 0.0 END AS "tech_support_Yes",
         CASE WHEN str_streaming_tv = 'No internet service' THEN 1.0 ELSE 0.0 END AS "streaming_tv_No internet service",
         CASE WHEN str_streaming_tv = 'Yes' THEN 1.0 ELSE 0.0 END AS "streaming_tv_Yes",
         CASE WHEN str_streaming_movies = 'No internet service' THEN 1.0 ELSE 0.0 END AS "streaming_movies_No internet service",
         CASE WHEN str_streaming_movies = 'Yes' THEN 1.0 ELSE 0.0 END AS "streaming_movies_Yes",
         CASE WHEN str_payment_method = 'Credit card (automatic)' THEN 1.0 ELSE 0.0 END AS "payment_method_Credit card (automatic)",
         CASE WHEN str_payment_method = 'Electronic check' THEN 1.0 ELSE 0.0 END AS "payment_method_Electronic check",
         CASE WHEN str_payment_method = 'Mailed check' THEN 1.0 ELSE 0.0 END AS "payment_method_Mailed check",
         CASE WHEN CASE WHEN tenure <= 12 THEN '0-12' WHEN tenure <= 24 THEN '13-24' WHEN tenure <= 48 THEN '25-48' ELSE '49+' END = '13-24' THEN 1.0 ELSE 0.0 END AS "tenure_group_13-24",
         CASE WHEN CASE WHEN tenure <= 12 THEN '0-12' WHEN tenure <= 24 THEN '13-24' WHEN tenure <= 48 THEN '25-48' ELSE '49+' END = '25-48' THEN 1.0 ELSE 0.0 END AS "tenure_group_25-48",
         CASE WHEN CASE WHEN tenure <= 12 THEN '0-12' WHEN tenure <= 24 THEN '13-24' WHEN tenure <= 48 THEN '25-48' ELSE '49+' END = '49+' THEN 1.0 ELSE 0.0 END AS "tenure_group_49+"
  FROM parsed
), u AS (
  UNPIVOT fx ON "senior_citizen", "partner", "dependents", "tenure", "paperless_billing", "monthly_charges", "total_charges", "phone_service", "total_services", "avg_monthly_spend_ratio", "combined_risk_flag", "payment_risk_flag", "contract_ordinal", "gender_Male", "multiple_lines_No phone service", "multiple_lines_Yes", "internet_service_Fiber optic", "internet_service_No", "online_security_No internet service", "online_security_Yes", "online_backup_No internet service", "online_backup_Yes", "device_protection_No internet service", "device_protection_Yes", "tech_support_No internet service", "tech_support_Yes", "streaming_tv_No internet service", "streaming_tv_Yes", "streaming_movies_No internet service", "streaming_movies_Yes", "payment_method_Credit card (automatic)", "payment_method_Electronic check", "payment_method_Mailed check", "tenure_group_13-24", "tenure_group_25-48", "tenure_group_49+" INTO NAME feature VALUE x
), long AS (
  SELECT u.rid, u.request_id, u.customer_id, u.error, w.feature, w.position, u.x,
         (u.x - w.train_mean) / w.train_std AS z, w.coefficient, w.background_mean
  FROM u JOIN model_weights w ON w.feature = u.feature
)
SELECT any_value(request_id) AS request_id,
       CASE WHEN any_value(error) IS NULL THEN list(x ORDER BY position) END AS features,
       any_value(error) AS error
FROM long
GROUP BY rid
