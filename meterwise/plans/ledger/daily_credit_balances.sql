-- Balances and spending of every account on every day since its first event.
WITH e AS (SELECT DISTINCT account_uuid, event_uuid, event_name, published_at, CAST(published_at AT TIME ZONE 'UTC' AS DATE) AS d,
                  point_hold, points_available, point_cost_for_event FROM ledger_events),
c AS (SELECT account_uuid, CAST(unnest(generate_series(min(d), (SELECT max(d) FROM e), INTERVAL 1 DAY)) AS DATE) AS day FROM e GROUP BY account_uuid),
b AS (SELECT account_uuid, d, point_hold, points_available FROM e
      QUALIFY row_number() OVER (PARTITION BY account_uuid, d ORDER BY published_at DESC, point_hold DESC, event_uuid DESC) = 1),
s AS (SELECT account_uuid, d, sum(point_cost_for_event) AS spent FROM e WHERE event_name IN ('SESSION_CONCLUDED', 'SESSION_REFUND') GROUP BY ALL)
SELECT c.account_uuid, c.day, b.points_available, b.point_hold, CAST(coalesce(s.spent, 0) AS BIGINT) AS points_spent
FROM c ASOF JOIN b ON c.account_uuid = b.account_uuid AND c.day >= b.d
LEFT JOIN s ON s.account_uuid = c.account_uuid AND s.d = c.day
