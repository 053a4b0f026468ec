-- Credits left and the days they last.
WITH e AS (SELECT DISTINCT account_uuid, event_uuid, event_name, published_at, point_hold, points_available, point_cost_for_event FROM ledger_events),
a AS (SELECT max(published_at) AS moment FROM e WHERE event_name IN ('SESSION_CONCLUDED', 'SESSION_REFUND')),
l AS (SELECT *, row_number() OVER (PARTITION BY account_uuid ORDER BY published_at DESC, point_hold DESC, event_uuid DESC) AS r FROM e, a WHERE published_at <= moment),
g AS (
  SELECT account_uuid, max(points_available) FILTER (r = 1) AS points_available,
         CAST(coalesce(sum(point_cost_for_event) FILTER (event_name IN ('SESSION_CONCLUDED', 'SESSION_REFUND') AND published_at > moment - INTERVAL 2160 HOUR), 0) AS BIGINT) AS points_burned
  FROM l GROUP BY account_uuid)
SELECT *, CASE WHEN points_burned > 0 THEN CASE WHEN points_available <= 0 THEN 0 ELSE 90.0 * points_available / points_burned END END AS runway_days FROM g
