WITH w AS (
  SELECT row_number() OVER () AS rid, s.customer_id, s.gender, s.senior_citizen, s.partner, s.dependents, s.tenure,
         a.contract, a.paperless_billing, a.payment_method, a.monthly_charges, a.total_charges,
         v.phone_service, v.multiple_lines, v.internet_service, v.online_security, v.online_backup,
         v.device_protection, v.tech_support, v.streaming_tv, v.streaming_movies, c.churn,
         CASE WHEN s.tenure > -1 AND s.tenure <= 12 THEN '0-12'
              WHEN s.tenure > 12 AND s.tenure <= 24 THEN '13-24'
              WHEN s.tenure > 24 AND s.tenure <= 48 THEN '25-48'
              WHEN s.tenure > 48 AND s.tenure <= 1000 THEN '49+' END AS tenure_group
  FROM subscribers s
  JOIN accounts a ON s.customer_id = a.customer_id
  JOIN services v ON s.customer_id = v.customer_id
  JOIN churn_status c ON s.customer_id = c.customer_id
), nominal AS (
  SELECT rid, customer_id, col, val FROM w
  UNPIVOT INCLUDE NULLS (val FOR col IN (gender, multiple_lines, internet_service, online_security,
      online_backup, device_protection, tech_support, streaming_tv, streaming_movies, payment_method,
      tenure_group))
), levels AS (
  SELECT col, level FROM (
    SELECT col, val AS level, row_number() OVER (PARTITION BY col ORDER BY val) AS k
    FROM (SELECT DISTINCT col, val FROM nominal WHERE val IS NOT NULL)
  ) WHERE k > 1
), dummies AS (
  SELECT n.rid, n.customer_id, l.col || '_' || l.level AS name,
         CASE WHEN n.val = l.level THEN 1 ELSE 0 END AS flag
  FROM nominal n JOIN levels l ON n.col = l.col
)
SELECT any_value(customer_id) AS customer_id, map_from_entries(list((name, flag))) AS dummies
FROM dummies GROUP BY rid
