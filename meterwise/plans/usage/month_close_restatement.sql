-- Revenue of each month at four closes and now.
WITH r AS (
  SELECT *, CAST(date_trunc('month', timestamp_hour AT TIME ZONE 'UTC') AS DATE) AS month,
         coalesce(billing_status IN ('EMPLOYEE', 'PAID', 'PREPAID', '', 'NO_BILLING', 'REVIEW_MANUALLY'), false) AS rev
  FROM usage_hours),
d AS (SELECT unnest([0, 5, 15, 30, 100000]) AS close_days),
b AS (
  SELECT month, close_days, billing_status, any_value(rev) AS rev, count(*) AS n, sum(usage_compute) AS c, sum(usage_storage) AS s,
         sum(usage_backup) AS k, sum(usage_transfer) AS t
  FROM r, d WHERE close_days = 100000
     OR recorded_at AT TIME ZONE 'UTC' < CAST(month + INTERVAL 1 MONTH AS TIMESTAMP) + to_days(CAST(close_days AS INTEGER))
  GROUP BY month, close_days, billing_status),
m AS (
  SELECT month, close_days, sum(n) AS n,
         sum(CASE WHEN rev THEN c ELSE 0 END) + sum(CASE WHEN rev THEN s * 0.4 ELSE 0 END)
         + sum(CASE WHEN rev THEN k * 0.1 ELSE 0 END) + sum(CASE WHEN rev THEN t * 0.6 ELSE 0 END) AS mrr
  FROM b GROUP BY month, close_days)
SELECT f.month, CAST(d.close_days AS INTEGER) AS close_days, m.mrr AS booked_mrr, f.mrr AS final_mrr,
       round(f.mrr - m.mrr, 2) AS restated_mrr, CAST(f.n - coalesce(m.n, 0) AS BIGINT) AS late_rows
FROM m f CROSS JOIN d LEFT JOIN m ON m.month = f.month AND m.close_days = d.close_days
WHERE f.close_days = 100000 AND d.close_days < 100000
