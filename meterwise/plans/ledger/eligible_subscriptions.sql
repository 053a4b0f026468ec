-- Subscriptions provisioned at or after the clean-data cutoff.
SELECT DISTINCT subscription_uuid
FROM ledger_events
WHERE event_name = 'ACCOUNT_PROVISIONED'
  AND published_at >= TIMESTAMPTZ '2020-09-18 00:00:00+00'
  AND subscription_uuid IS NOT NULL
