-- Earliest month with at least 100 credits of usage, per entity.
WITH em AS (
  SELECT CASE WHEN account_id IS NULL OR account_id = '' THEN organization_id ELSE account_id END AS entity_id,
         CAST(date_trunc('month', timestamp_hour AT TIME ZONE 'UTC') AS DATE) AS month,
         sum(usage_total) AS usage_total
  FROM usage_hours GROUP BY 1, 2)
SELECT entity_id, min(month) AS first_customer_month FROM em WHERE usage_total >= 100 GROUP BY 1
