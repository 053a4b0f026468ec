-- One straight line per history length and held-out month.
WITH priced AS (
WITH bs AS (
  SELECT CAST(date_trunc('month', timestamp_hour AT TIME ZONE 'UTC') AS DATE) AS month,
         coalesce(billing_status IN ('EMPLOYEE', 'PAID', 'PREPAID', '', 'NO_BILLING', 'REVIEW_MANUALLY'), false) AS is_revenue,
         sum(usage_compute) AS c, sum(usage_storage) AS s, sum(usage_backup) AS b, sum(usage_transfer) AS t
  FROM usage_hours GROUP BY month, billing_status),
m AS (
  SELECT month,
         sum(CASE WHEN is_revenue THEN c * 1.0 ELSE 0 END) AS compute_revenue,
         sum(CASE WHEN is_revenue THEN s * 0.4 ELSE 0 END) AS storage_revenue,
         sum(CASE WHEN is_revenue THEN b * 0.1 ELSE 0 END) AS backup_revenue,
         sum(CASE WHEN is_revenue THEN t * 0.6 ELSE 0 END) AS transfer_revenue
  FROM bs GROUP BY month)
SELECT month, compute_revenue, storage_revenue, backup_revenue, transfer_revenue,
       compute_revenue + storage_revenue + backup_revenue + transfer_revenue AS mrr
FROM m),
h AS (SELECT unnest([3, 6, 12, 24]) AS n),
f AS (
  SELECT h.n, p.month, p.mrr, count(*) AS months,
         avg(q.mrr) + regr_slope(q.mrr, datediff('month', p.month, q.month)) * (0 - avg(datediff('month', p.month, q.month))) AS forecast
  FROM h, priced p JOIN priced q ON q.mrr IS NOT NULL AND datediff('month', q.month, p.month) BETWEEN 1 AND h.n
  WHERE p.mrr IS NOT NULL GROUP BY ALL)
SELECT CAST(n AS INTEGER) AS history_months, month, forecast AS forecast_mrr, mrr AS actual_mrr, round(forecast - mrr, 2) AS forecast_error,
       round(abs(forecast - mrr) / nullif(abs(mrr), 0), 6) AS relative_error
FROM f WHERE months = n
