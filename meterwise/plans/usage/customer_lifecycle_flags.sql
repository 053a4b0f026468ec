-- Acquisition, churn and soft-churn flags per observed entity-month.
WITH em AS (
  SELECT CASE WHEN account_id IS NULL OR account_id = '' THEN organization_id ELSE account_id END AS entity_id,
         CAST(date_trunc('month', timestamp_hour AT TIME ZONE 'UTC') AS DATE) AS month,
         sum(usage_total) AS usage_total
  FROM usage_hours GROUP BY 1, 2),
lv AS (
  SELECT entity_id, month, usage_total,
         CASE WHEN row_number() OVER w > 1 THEN lag(usage_total, 1) OVER w ELSE 0 END AS prev_usage_total,
         min(CASE WHEN usage_total >= 100 THEN month END) OVER (PARTITION BY entity_id) AS first_active_month,
         max(CASE WHEN usage_total >= 100 THEN month END) OVER (PARTITION BY entity_id) AS last_active_month
  FROM em WINDOW w AS (PARTITION BY entity_id ORDER BY month))
SELECT entity_id, month,
       coalesce(month = first_active_month, false) AS is_customer_acq_period,
       coalesce(month = CAST(last_active_month + INTERVAL 1 MONTH AS DATE), false) AS is_customer_churn_period,
       coalesce(prev_usage_total >= 100, false) AND coalesce(usage_total < 100, false)
         AND NOT coalesce(month = CAST(last_active_month + INTERVAL 1 MONTH AS DATE), false) AS is_customer_soft_churn_period
FROM lv
