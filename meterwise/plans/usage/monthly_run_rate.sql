-- MRR with simple and trailing-three-row annualized run rates and a trailing twelve-row total.
WITH bs AS (
  SELECT CAST(date_trunc('month', timestamp_hour AT TIME ZONE 'UTC') AS DATE) AS month,
         coalesce(billing_status IN ('EMPLOYEE', 'PAID', 'PREPAID', '', 'NO_BILLING', 'REVIEW_MANUALLY'), false) AS is_revenue,
         sum(usage_compute) AS c, sum(usage_storage) AS s, sum(usage_backup) AS b, sum(usage_transfer) AS t
  FROM usage_hours GROUP BY month, billing_status),
m AS (
  SELECT month,
         sum(CASE WHEN is_revenue THEN c * 1.0 ELSE 0 END) + sum(CASE WHEN is_revenue THEN s * 0.4 ELSE 0 END)
         + sum(CASE WHEN is_revenue THEN b * 0.1 ELSE 0 END) + sum(CASE WHEN is_revenue THEN t * 0.6 ELSE 0 END) AS mrr
  FROM bs GROUP BY month)
SELECT month, mrr, 12 * mrr AS simple_arr_forecast,
       12 * avg(mrr) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg_l90_arr_forecast,
       sum(mrr) OVER (ORDER BY month ROWS BETWEEN 11 PRECEDING AND CURRENT ROW) AS trailing_12_month_total
FROM m
