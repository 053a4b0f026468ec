-- Periods of unchanged subscription state.
WITH d AS (
  SELECT *, row_number() OVER (PARTITION BY account_id, subscription_id, dt
    ORDER BY arr DESC NULLS LAST, mrr DESC NULLS LAST, subscription_state DESC NULLS LAST, trial_status DESC NULLS LAST) AS r
  FROM subscription_snapshots),
c AS (
  SELECT account_id, subscription_id, dt, subscription_state, trial_status, mrr, arr,
         row_number() OVER w = 1 OR lag(subscription_state) OVER w IS DISTINCT FROM subscription_state
         OR lag(trial_status) OVER w IS DISTINCT FROM trial_status OR lag(mrr) OVER w IS DISTINCT FROM mrr
         OR lag(arr) OVER w IS DISTINCT FROM arr AS changed
  FROM d WHERE r = 1 WINDOW w AS (PARTITION BY account_id, subscription_id ORDER BY dt)),
p AS (SELECT *, lead(dt) OVER (PARTITION BY account_id, subscription_id ORDER BY dt) AS valid_to FROM c WHERE changed)
SELECT account_id, subscription_id, dt AS valid_from, valid_to, valid_to IS NULL AS is_current, subscription_state, trial_status, mrr, arr FROM p
