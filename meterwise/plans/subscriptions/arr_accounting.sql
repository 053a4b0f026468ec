-- Month-end ARR movement classification per subscription.
WITH s AS (
  SELECT *, CASE WHEN coalesce(dt <= CAST(trial_ends_at AT TIME ZONE 'UTC' AS DATE), false) OR coalesce(upgrade_status = 'upgrade', false)
                 THEN CAST(0 AS DECIMAL(18,2)) ELSE coalesce(arr, 0) END AS narr
  FROM subscription_snapshots WHERE dt = last_day(dt)),
p AS (
  SELECT c.dt, pr.dt AS prev_dt, c.account_id, c.subscription_id, c.narr AS curr_arr, pr.narr AS prev_arr,
         epoch_ms(CAST(c.dt AS TIMESTAMP)) AS dt_epoch, epoch_ms(CAST(pr.dt AS TIMESTAMP)) AS prev_dt_epoch,
         c.trial_status, c.upgrade_status, c.subscription_state, c.trial_ends_at
  FROM s c LEFT JOIN s pr
    ON pr.account_id = c.account_id AND pr.subscription_id = c.subscription_id
   AND pr.dt = CAST(date_trunc('month', c.dt) - INTERVAL 1 DAY AS DATE)
   AND (c.expires_at IS NULL OR c.expires_at >= CAST(c.dt AS TIMESTAMPTZ))
  WHERE c.is_internal = false),
a AS (
  SELECT DISTINCT dt, prev_dt, account_id, subscription_id, curr_arr, prev_arr,
         CASE WHEN trial_status = 'paying' AND upgrade_status = 'upgrade' THEN 'upgraded'
              WHEN curr_arr > 0 AND prev_dt IS NULL THEN 'new'
              WHEN curr_arr = prev_arr AND prev_arr > 0 THEN 'retained'
              WHEN curr_arr > prev_arr AND subscription_state = 'active' THEN 'expansion'
              WHEN curr_arr < prev_arr AND subscription_state = 'active' THEN 'contraction'
              WHEN curr_arr = 0 AND prev_arr > 0 THEN 'churn' END AS curr_arr_bucket,
         coalesce(curr_arr, 0) - coalesce(prev_arr, 0) AS arr_change,
         CASE WHEN trial_status = 'trial'
                   AND date_trunc('month', trial_ends_at AT TIME ZONE 'UTC') > date_trunc('month', dt)
              THEN CAST(0 AS DECIMAL(19,2)) ELSE coalesce(curr_arr, 0) - coalesce(prev_arr, 0) END AS arr_change_adjusted
  FROM p)
SELECT * FROM a
