-- Every session with its account's latest order completed by then.
WITH matched AS (
  SELECT s.session_id, s.account_id, s.created_at, o.order_id, o.completed_at, o.credit_total,
         row_number() OVER (PARTITION BY s.session_id ORDER BY o.completed_at DESC NULLS LAST, o.order_id DESC) AS n
  FROM study_sessions s LEFT JOIN credit_orders o
    ON o.account_id = s.account_id AND o.state = 'completed' AND o.completed_at <= s.created_at)
SELECT session_id, account_id, created_at, order_id, completed_at AS order_completed_at, credit_total,
       (epoch_us(created_at) - epoch_us(completed_at)) // 86400000000 AS days_since_order
FROM matched WHERE n = 1
