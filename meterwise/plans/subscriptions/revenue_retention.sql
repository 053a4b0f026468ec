-- What the accounts of a year ago pay today.
WITH s AS (
  SELECT account_id, subscription_id, CAST(date_trunc('month', dt) AS DATE) AS month, dt,
         CASE WHEN coalesce(dt <= CAST(trial_ends_at AT TIME ZONE 'UTC' AS DATE), false) OR coalesce(upgrade_status = 'upgrade', false)
              THEN 0 ELSE coalesce(arr, 0) END AS arr
  FROM subscription_snapshots WHERE is_internal = false),
l AS (SELECT *, row_number() OVER (PARTITION BY account_id, subscription_id, month ORDER BY dt DESC, arr DESC) AS r FROM s),
a AS (SELECT account_id, month, sum(arr) AS arr FROM l WHERE r = 1 GROUP BY ALL),
m AS (SELECT CAST(unnest(generate_series((SELECT min(month) + INTERVAL 12 MONTH FROM a), (SELECT max(month) FROM a), INTERVAL 1 MONTH)) AS DATE) AS month),
p AS (
  SELECT m.month, t.arr AS was, CASE WHEN t.arr IS NULL THEN NULL ELSE coalesce(n.arr, 0) END AS is_now
  FROM m LEFT JOIN a t ON t.month = m.month - INTERVAL 12 MONTH AND t.arr > 0
  LEFT JOIN a n ON n.month = m.month AND n.account_id = t.account_id),
g AS (
  SELECT month, coalesce(sum(was), 0) AS starting_arr, coalesce(sum(is_now - was) FILTER (is_now > was), 0) AS expansion_arr,
         coalesce(sum(was - is_now) FILTER (is_now < was AND is_now <> 0), 0) AS contraction_arr,
         coalesce(sum(was) FILTER (is_now = 0), 0) AS churned_arr, coalesce(sum(is_now), 0) AS ending_arr
  FROM p GROUP BY month)
SELECT *, CAST(ending_arr AS DOUBLE) / nullif(CAST(starting_arr AS DOUBLE), 0) AS net_retention,
       CAST(starting_arr - contraction_arr - churned_arr AS DOUBLE) / nullif(CAST(starting_arr AS DOUBLE), 0) AS gross_retention
FROM g
