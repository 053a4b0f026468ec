-- Grants and uses laid end to end in each account; a grant pays for a session where they overlap.
WITH e AS (SELECT DISTINCT account_uuid, event_uuid, session_uuid, event_name, published_at, points_available, point_cost_for_event FROM ledger_events),
g AS (SELECT account_uuid, event_uuid, published_at, CASE event_name WHEN 'ACCOUNT_PROVISIONED' THEN points_available ELSE -point_cost_for_event END AS points
      FROM e WHERE event_name IN ('ACCOUNT_PROVISIONED', 'GRANT_POINTS')),
lots AS (SELECT account_uuid, event_uuid, points, sum(points) OVER (PARTITION BY account_uuid ORDER BY published_at, event_uuid ROWS UNBOUNDED PRECEDING) AS upto FROM g WHERE points > 0),
u AS (SELECT account_uuid, session_uuid, min(published_at) FILTER (event_name = 'SESSION_CONCLUDED') AS moment, sum(point_cost_for_event) AS points
      FROM e WHERE event_name IN ('SESSION_CONCLUDED', 'SESSION_REFUND') AND session_uuid IS NOT NULL GROUP BY ALL),
uses AS (SELECT account_uuid, session_uuid, points, sum(points) OVER (PARTITION BY account_uuid ORDER BY moment, session_uuid ROWS UNBOUNDED PRECEDING) AS upto
         FROM u WHERE points > 0 AND moment IS NOT NULL),
paid AS (SELECT s.account_uuid, l.event_uuid, s.session_uuid, least(l.upto, s.upto) - greatest(l.upto - l.points, s.upto - s.points) AS points
         FROM uses s JOIN lots l ON l.account_uuid = s.account_uuid AND l.upto > s.upto - s.points AND s.upto > l.upto - l.points),
owed AS (SELECT s.account_uuid, s.session_uuid, s.points - coalesce(sum(p.points), 0) AS points
         FROM uses s LEFT JOIN paid p USING (account_uuid, session_uuid) GROUP BY s.account_uuid, s.session_uuid, s.points)
SELECT account_uuid, event_uuid AS lot_event_uuid, session_uuid, CAST(points AS BIGINT) AS points_used FROM paid
UNION ALL SELECT account_uuid, NULL, session_uuid, CAST(points AS BIGINT) FROM owed WHERE points > 0
