-- Monthly active, new, churning and soft-churning customer counts over the usage calendar.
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
  FROM em WINDOW w AS (PARTITION BY entity_id ORDER BY month)),
fl AS (
  SELECT month,
         coalesce(usage_total >= 100, false) AS active,
         coalesce(month = first_active_month, false) AS acq,
         coalesce(month = CAST(last_active_month + INTERVAL 1 MONTH AS DATE), false) AS churn,
         coalesce(prev_usage_total >= 100, false) AND coalesce(usage_total < 100, false)
           AND NOT coalesce(month = CAST(last_active_month + INTERVAL 1 MONTH AS DATE), false) AS soft
  FROM lv),
cal AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM em)
SELECT cal.month,
       CAST(count(*) FILTER (WHERE fl.active) AS BIGINT) AS active_customers,
       CAST(count(*) FILTER (WHERE fl.acq) AS BIGINT) AS net_new_customers,
       CAST(count(*) FILTER (WHERE fl.churn) AS BIGINT) AS churning_customers,
       CAST(count(*) FILTER (WHERE fl.soft) AS BIGINT) AS soft_churning_customers
FROM cal LEFT JOIN fl ON fl.month = cal.month
GROUP BY cal.month
