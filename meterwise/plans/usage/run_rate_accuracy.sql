-- Each month's annualized run rates against the MRR of the twelve calendar months that follow.
WITH bs AS (
  SELECT CAST(date_trunc('month', timestamp_hour AT TIME ZONE 'UTC') AS DATE) AS month,
         coalesce(billing_status IN ('EMPLOYEE', 'PAID', 'PREPAID', '', 'NO_BILLING', 'REVIEW_MANUALLY'), false) AS is_revenue,
         sum(usage_compute) AS c, sum(usage_storage) AS s, sum(usage_backup) AS b, sum(usage_transfer) AS t
  FROM usage_hours GROUP BY month, billing_status),
m AS (
  SELECT month,
         sum(CASE WHEN is_revenue THEN c * 1.0 ELSE 0 END) + sum(CASE WHEN is_revenue THEN s * 0.4 ELSE 0 END)
         + sum(CASE WHEN is_revenue THEN b * 0.1 ELSE 0 END) + sum(CASE WHEN is_revenue THEN t * 0.6 ELSE 0 END) AS mrr
  FROM bs GROUP BY month),
rr AS (
  SELECT month, mrr, year(month) * 12 + month(month) AS idx,
         12 * mrr AS simple_arr_forecast,
         12 * avg(mrr) OVER (ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg_l90_arr_forecast
  FROM m),
ahead AS (
  SELECT a.month, a.simple_arr_forecast, a.avg_l90_arr_forecast,
         count(b.mrr) AS months_observed,
         CASE WHEN count(b.mrr) = 12 THEN sum(b.mrr) END AS actual
  FROM rr a LEFT JOIN rr b ON b.idx BETWEEN a.idx + 1 AND a.idx + 12
  GROUP BY a.month, a.simple_arr_forecast, a.avg_l90_arr_forecast)
SELECT month, simple_arr_forecast, avg_l90_arr_forecast,
       actual AS next_12_month_revenue,
       months_observed,
       CASE WHEN actual <> 0 THEN (simple_arr_forecast - actual) / actual END AS simple_relative_error,
       CASE WHEN actual <> 0 THEN (avg_l90_arr_forecast - actual) / actual END AS avg_l90_relative_error,
       abs(CASE WHEN actual <> 0 THEN (simple_arr_forecast - actual) / actual END) <= 0.15 AS simple_within_tolerance,
       abs(CASE WHEN actual <> 0 THEN (avg_l90_arr_forecast - actual) / actual END) <= 0.15 AS avg_l90_within_tolerance
FROM ahead
