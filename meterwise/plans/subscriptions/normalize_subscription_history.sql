-- Cleaned subscription snapshots.
SELECT dt, account_id, subscription_id,
       coalesce(mrr, 0) AS raw_mrr,
       CASE WHEN coalesce(dt <= CAST(trial_ends_at AT TIME ZONE 'UTC' AS DATE), false) OR coalesce(upgrade_status = 'upgrade', false)
            THEN CAST(0 AS DECIMAL(18,2)) ELSE coalesce(mrr, 0) END AS mrr,
       coalesce(arr, 0) AS raw_arr,
       CASE WHEN coalesce(dt <= CAST(trial_ends_at AT TIME ZONE 'UTC' AS DATE), false) OR coalesce(upgrade_status = 'upgrade', false)
            THEN CAST(0 AS DECIMAL(18,2)) ELSE coalesce(arr, 0) END AS arr,
       CASE WHEN interval_unit = 'months' AND interval_length = 1 THEN 'monthly'
            WHEN interval_unit = 'months' AND interval_length = 12 THEN 'annual'
            ELSE CAST(interval_length AS VARCHAR) || ' ' || interval_unit END AS subscription_cycle
FROM subscription_snapshots
