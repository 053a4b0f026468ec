-- Each account's latest provisioning or launch event by event_type, ties kept.
WITH c AS (
  SELECT *, rank() OVER (PARTITION BY account_uuid
                         ORDER BY published_at DESC NULLS FIRST, point_hold DESC NULLS FIRST, event_uuid DESC NULLS FIRST) AS r
  FROM ledger_events WHERE event_type IN ('ACCOUNT_PROVISIONED', 'SESSION_LAUNCHED'))
SELECT account_uuid, subscription_uuid, workspace_uuid, event_uuid, event_type, published_at, points_available,
       point_cost, point_hold, points_available + point_cost AS session_units_purchased
FROM c WHERE r = 1
