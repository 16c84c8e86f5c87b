WITH cm AS (
  SELECT model,
         CAST(COUNT(*) FILTER (WHERE churn_binary <> 1 AND NOT churn_probability > 0.5) AS BIGINT) AS tn,
         CAST(COUNT(*) FILTER (WHERE churn_binary <> 1 AND churn_probability > 0.5) AS BIGINT) AS fp,
         CAST(COUNT(*) FILTER (WHERE churn_binary = 1 AND NOT churn_probability > 0.5) AS BIGINT) AS fn,
         CAST(COUNT(*) FILTER (WHERE churn_binary = 1 AND churn_probability > 0.5) AS BIGINT) AS tp
  FROM holdout_predictions WHERE churn_probability IS NOT NULL
  GROUP BY model
)
SELECT model,
       CASE WHEN tp + tn + fp + fn > 0 THEN (tp + tn)::DOUBLE / (tp + tn + fp + fn) ELSE 0.0 END AS accuracy,
       CASE WHEN tp + fp > 0 THEN tp::DOUBLE / (tp + fp) ELSE 0.0 END AS "precision",
       CASE WHEN tp + fn > 0 THEN tp::DOUBLE / (tp + fn) ELSE 0.0 END AS recall,
       CASE WHEN 2 * tp + fp + fn > 0 THEN 2.0 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1
FROM cm
