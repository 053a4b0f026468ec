-- Trials by the month they started in, and what became of them.
WITH s AS (SELECT * FROM subscription_snapshots WHERE is_internal = false),
t AS (SELECT account_id, subscription_id, CAST(min(trial_started_at) AT TIME ZONE 'UTC' AS DATE) AS started, max(dt) AS latest
      FROM s GROUP BY ALL HAVING min(trial_started_at) IS NOT NULL),
c AS (SELECT account_id, subscription_id, min(dt) AS paid_on FROM s JOIN t USING (account_id, subscription_id)
      WHERE dt > started AND trial_status = 'paying' GROUP BY ALL),
f AS (
  SELECT started, paid_on,
         (SELECT coalesce(max(mrr), 0) FROM s WHERE s.account_id = t.account_id AND s.subscription_id = t.subscription_id AND dt = paid_on AND trial_status = 'paying') AS mrr,
         EXISTS (FROM s WHERE s.account_id = t.account_id AND s.subscription_id = t.subscription_id AND dt = latest AND trial_status = 'trial') AS still_open
  FROM t LEFT JOIN c USING (account_id, subscription_id))
SELECT CAST(date_trunc('month', started) AS DATE) AS trial_month, count(*) AS trials, count(paid_on) AS converted,
       count(*) FILTER (paid_on IS NULL AND still_open) AS open_trials, count(*) FILTER (paid_on IS NULL AND NOT still_open) AS lost_trials,
       count(paid_on) / count(*) AS conversion_rate, coalesce(sum(mrr) FILTER (paid_on IS NOT NULL), 0) AS converted_mrr,
       median(paid_on - started) AS median_days_to_paying
FROM f GROUP BY 1
