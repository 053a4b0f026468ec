-- Active entities (>= 100 credits) in each month of the gap-free usage calendar.
WITH em AS (
  SELECT CASE WHEN account_id IS NULL OR account_id = '' THEN organization_id ELSE account_id END AS entity_id,
         CAST(date_trunc('month', timestamp_hour AT TIME ZONE 'UTC') AS DATE) AS month,
         sum(usage_total) AS usage_total
  FROM usage_hours GROUP BY 1, 2),
cal AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM em)
SELECT cal.month, CAST(count(em.entity_id) AS BIGINT) AS active_customers
FROM cal LEFT JOIN em ON em.month = cal.month AND em.usage_total >= 100
GROUP BY cal.month
