-- Total usage per customer entity (account, else organization) and UTC month.
SELECT CASE WHEN account_id IS NULL OR account_id = '' THEN organization_id ELSE account_id END AS entity_id,
       CAST(date_trunc('month', timestamp_hour AT TIME ZONE 'UTC') AS DATE) AS month,
       sum(usage_total) AS usage_total
FROM usage_hours
GROUP BY 1, 2
