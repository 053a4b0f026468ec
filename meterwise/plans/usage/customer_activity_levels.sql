-- Per observed entity-month: lagged totals, threshold flags, first and last active months.
WITH em AS (
  SELECT CASE WHEN account_id IS NULL OR account_id = '' THEN organization_id ELSE account_id END AS entity_id,
         CAST(date_trunc('month', timestamp_hour AT TIME ZONE 'UTC') AS DATE) AS month,
         sum(usage_total) AS usage_total
  FROM usage_hours GROUP BY 1, 2),
lv AS (
  SELECT entity_id, month, usage_total,
         CASE WHEN row_number() OVER w > 1 THEN lag(usage_total, 1) OVER w ELSE 0 END AS prev_usage_total,
         CASE WHEN row_number() OVER w > 2 THEN lag(usage_total, 2) OVER w ELSE 0 END AS prev2_usage_total,
         min(CASE WHEN usage_total >= 100 THEN month END) OVER (PARTITION BY entity_id) AS first_active_month,
         max(CASE WHEN usage_total >= 100 THEN month END) OVER (PARTITION BY entity_id) AS last_active_month
  FROM em WINDOW w AS (PARTITION BY entity_id ORDER BY month))
SELECT entity_id, month, usage_total, CAST(prev_usage_total AS DOUBLE) AS prev_usage_total,
       CAST(prev2_usage_total AS DOUBLE) AS prev2_usage_total,
       coalesce(usage_total >= 100, false) AS is_curr_period_customer,
       coalesce(prev_usage_total >= 100, false) AS is_prev_period_customer,
       coalesce(prev_usage_total < 100, false) AND coalesce(usage_total >= 100, false) AS crossed_active_threshold_curr_period,
       coalesce(prev_usage_total >= 100, false) AND coalesce(usage_total < 100, false) AS crossed_churn_threshold_curr_period,
       coalesce(prev_usage_total < 100, false) AND coalesce(usage_total < 100, false) AS below_threshold_two_periods,
       coalesce(prev2_usage_total < 100, false) AND coalesce(prev_usage_total < 100, false)
         AND coalesce(usage_total < 100, false) AS below_threshold_three_periods,
       first_active_month, last_active_month
FROM lv
