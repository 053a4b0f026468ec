-- Current state per subscription: its rows at the latest day, greatest arr, mrr, state and trial status first.
WITH r AS (
  SELECT *, rank() OVER (PARTITION BY account_id, subscription_id
                         ORDER BY dt DESC, arr DESC NULLS LAST, mrr DESC NULLS LAST,
                                  subscription_state DESC NULLS LAST, trial_status DESC NULLS LAST) AS k
  FROM subscription_snapshots)
SELECT DISTINCT account_id, subscription_id, dt AS latest_dt, subscription_state, trial_status, mrr, arr
FROM r WHERE k = 1
