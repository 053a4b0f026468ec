-- Reconciled events at their session's furthest step, with adjusted cost and hold.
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
recon AS (SELECT * FROM concl UNION SELECT * FROM mid),
e AS (
  SELECT *, CASE event_name WHEN 'SESSION_LAUNCHED' THEN 1 WHEN 'SESSION_CONCLUDED' THEN 2 WHEN 'SESSION_REFUND' THEN 3 END AS step
  FROM recon),
life AS (
  SELECT event_uuid, session_uuid, event_name, step,
         max(step) OVER w AS max_step,
         CASE WHEN max(step) OVER w = 1 THEN 'LAUNCHED' WHEN max(step) OVER w = 3 THEN 'REFUNDED'
              ELSE max(current_session_state) OVER w END AS session_state,
         sum(point_cost_for_event) OVER w AS reconciled_point_cost,
         sum(point_hold_for_event) OVER w AS reconciled_point_hold,
         sum(CASE WHEN step = 3 THEN point_cost_for_event END) OVER w AS total_refunded_points,
         max(published_at) OVER w AS max_published_at,
         max(CASE WHEN step = 1 THEN published_at END) OVER w AS session_launched_at,
         max(CASE WHEN step = 2 THEN published_at END) OVER w AS session_concluded_at,
         max(CASE WHEN step = 3 THEN published_at END) OVER w AS session_refunded_at,
         max(participant_uuid) OVER w AS final_participant_uuid,
         max(panel_type) OVER w AS panel_type,
         max(CASE WHEN step = 1 THEN session_duration END) OVER w AS scheduled_session_duration,
         max(CASE WHEN step = 2 THEN session_duration END) OVER w AS actual_session_duration
  FROM e
  WINDOW w AS (PARTITION BY session_uuid))
SELECT event_uuid, session_uuid, event_name, session_state, reconciled_point_cost, reconciled_point_hold,
       total_refunded_points,
       CASE WHEN session_launched_at IS NULL AND reconciled_point_cost < 0 THEN NULL ELSE reconciled_point_cost END AS adjusted_point_cost,
       CASE WHEN session_launched_at IS NULL THEN NULL ELSE reconciled_point_hold END AS adjusted_point_hold
FROM life WHERE step = max_step
