-- Masked intermediate events of eligible subscriptions.
WITH elig AS (
  SELECT DISTINCT subscription_uuid FROM ledger_events
  WHERE event_name = 'ACCOUNT_PROVISIONED' AND published_at >= TIMESTAMPTZ '2020-09-18 00:00:00+00'),
st AS (
  SELECT session_uid,
         CASE state WHEN 'completed' THEN 'COMPLETED' WHEN 'problem' THEN 'FAILED'
                    WHEN 'expired' THEN 'CANCELED' WHEN 'canceled' THEN 'CANCELED' END AS current_session_state
  FROM study_sessions WHERE is_deleted = false),
c AS (
  SELECT *, rank() OVER (PARTITION BY session_uuid ORDER BY published_at DESC) AS r
  FROM ledger_events
  WHERE event_name = 'SESSION_CONCLUDED' AND session_uuid IS NOT NULL AND published_at IS NOT NULL
    AND subscription_uuid IN (SELECT subscription_uuid FROM elig)),
concl AS (
  SELECT DISTINCT c.event_uuid, c.published_at, c.subscription_uuid, c.workspace_uuid, c.session_uuid, c.participant_uuid,
         c.panel_type, c.event_name, c.point_cost_for_event, c.point_hold_for_event, c.session_type, c.session_duration,
         c.session_status, st.current_session_state
  FROM c LEFT JOIN st ON st.session_uid = c.session_uuid
  WHERE c.r = 1),
mid AS (
  SELECT DISTINCT event_uuid, published_at, subscription_uuid, workspace_uuid, session_uuid,
         CAST(NULL AS VARCHAR) AS participant_uuid,
         CASE WHEN event_name = 'SESSION_LAUNCHED' THEN panel_type END AS panel_type,
         event_name, point_cost_for_event, point_hold_for_event, session_type, session_duration, session_status,
         CAST(NULL AS VARCHAR) AS current_session_state
  FROM ledger_events
  WHERE event_name IS NOT NULL AND event_name NOT IN ('SESSION_CONCLUDED', 'ACCOUNT_PROVISIONED', 'GRANT_POINTS')
    AND subscription_uuid IN (SELECT subscription_uuid FROM elig)),
recon AS (SELECT * FROM concl UNION SELECT * FROM mid)
SELECT * FROM mid
