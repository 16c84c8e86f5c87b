WITH w AS (
SELECT s.customer_id, s.gender, s.senior_citizen, s.partner, s.dependents, s.tenure,
       a.contract, a.paperless_billing, a.payment_method, a.monthly_charges, a.total_charges,
       v.phone_service, v.multiple_lines, v.internet_service, v.online_security, v.online_backup,
       v.device_protection, v.tech_support, v.streaming_tv, v.streaming_movies, c.churn
FROM subscribers s
JOIN accounts a ON s.customer_id = a.customer_id
JOIN services v ON s.customer_id = v.customer_id
JOIN churn_status c ON s.customer_id = c.customer_id
), m AS (SELECT
  'customer_id' AS column_name, CAST(COUNT(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS missing FROM w
UNION ALL SELECT
  'gender' AS column_name, CAST(COUNT(*) FILTER (WHERE gender IS NULL) AS BIGINT) AS missing FROM w
UNION ALL SELECT
  'senior_citizen' AS column_name, CAST(COUNT(*) FILTER (WHERE senior_citizen IS NULL) AS BIGINT) AS missing FROM w
UNION ALL SELECT
  'partner' AS column_name, CAST(COUNT(*) FILTER (WHERE partner IS NULL) AS BIGINT) AS missing FROM w
UNION ALL SELECT
  'dependents' AS column_name, CAST(COUNT(*) FILTER (WHERE dependents IS NULL) AS BIGINT) AS missing FROM w
UNION ALL SELECT
  'tenure' AS column_name, CAST(COUNT(*) FILTER (WHERE tenure IS NULL) AS BIGINT) AS missing FROM w
UNION ALL SELECT
  'contract' AS column_name, CAST(COUNT(*) FILTER (WHERE contract IS NULL) AS BIGINT) AS missing FROM w
UNION ALL SELECT
  'paperless_billing' AS column_name, CAST(COUNT(*) FILTER (WHERE paperless_billing IS NULL) AS BIGINT) AS missing FROM w
UNION ALL SELECT
  'payment_method' AS column_name, CAST(COUNT(*) FILTER (WHERE payment_method IS NULL) AS BIGINT) AS missing FROM w
UNION ALL SELECT
  'monthly_charges' AS column_name, CAST(COUNT(*) FILTER (WHERE monthly_charges IS NULL) AS BIGINT) AS missing FROM w
UNION ALL SELECT
  'total_charges' AS column_name, CAST(COUNT(*) FILTER (WHERE total_charges IS NULL) AS BIGINT) AS missing FROM w
UNION ALL SELECT
  'phone_service' AS column_name, CAST(COUNT(*) FILTER (WHERE phone_service IS NULL) AS BIGINT) AS missing FROM w
UNION ALL SELECT
  'multiple_lines' AS column_name, CAST(COUNT(*) FILTER (WHERE multiple_lines IS NULL) AS BIGINT) AS missing FROM w
UNION ALL SELECT
  'internet_service' AS column_name, CAST(COUNT(*) FILTER (WHERE internet_service IS NULL) AS BIGINT) AS missing FROM w
UNION ALL SELECT
  'online_security' AS column_name, CAST(COUNT(*) FILTER (WHERE online_security IS NULL) AS BIGINT) AS missing FROM w
UNION ALL SELECT
  'online_backup' AS column_name, CAST(COUNT(*) FILTER (WHERE online_backup IS NULL) AS BIGINT) AS missing FROM w
UNION ALL SELECT
  'device_protection' AS column_name, CAST(COUNT(*) FILTER (WHERE device_protection IS NULL) AS BIGINT) AS missing FROM w
UNION ALL SELECT
  'tech_support' AS column_name, CAST(COUNT(*) FILTER (WHERE tech_support IS NULL) AS BIGINT) AS missing FROM w
UNION ALL SELECT
  'streaming_tv' AS column_name, CAST(COUNT(*) FILTER (WHERE streaming_tv IS NULL) AS BIGINT) AS missing FROM w
UNION ALL SELECT
  'streaming_movies' AS column_name, CAST(COUNT(*) FILTER (WHERE streaming_movies IS NULL) AS BIGINT) AS missing FROM w
UNION ALL SELECT
  'churn' AS column_name, CAST(COUNT(*) FILTER (WHERE churn IS NULL) AS BIGINT) AS missing FROM w
) SELECT column_name, missing FROM m WHERE missing > 0
