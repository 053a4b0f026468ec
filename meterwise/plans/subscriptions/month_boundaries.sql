-- Month boundaries over the snapshot calendar.
WITH cal AS (
  SELECT CAST(unnest(generate_series(date_trunc('month', min(dt)), date_trunc('month', max(dt)), INTERVAL 1 MONTH)) AS DATE) AS m
  FROM subscription_snapshots)
SELECT m AS first_of_curr_month, last_day(m) AS end_of_curr_month,
       CAST(m - INTERVAL 1 MONTH AS DATE) AS first_of_prev_month, CAST(m - INTERVAL 1 DAY AS DATE) AS end_of_prev_month
FROM cal
