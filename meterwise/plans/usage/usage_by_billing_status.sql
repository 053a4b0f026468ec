-- Monthly usage per billing status with SKU split and revenue flag.
SELECT CAST(date_trunc('month', timestamp_hour AT TIME ZONE 'UTC') AS DATE) AS month,
       billing_status,
       coalesce(billing_status IN ('EMPLOYEE', 'PAID', 'PREPAID', '', 'NO_BILLING', 'REVIEW_MANUALLY'), false) AS is_revenue,
       sum(usage_total) AS usage_total, sum(usage_compute) AS usage_compute, sum(usage_storage) AS usage_storage,
       sum(usage_backup) AS usage_backup, sum(usage_transfer) AS usage_transfer
FROM usage_hours
GROUP BY 1, 2
