-- Monthly credit statement per customer account.
WITH o AS (
  SELECT *, CAST(date_trunc('month', completed_at AT TIME ZONE 'UTC') AS DATE) AS month
  FROM credit_orders WHERE state = 'completed' AND created_at >= TIMESTAMPTZ '2019-01-17 00:00:00+00'),
i AS (SELECT account_id, month, unnest(invoices).dollar_total AS d FROM o),
p AS (SELECT month, unnest(payments) AS p FROM o),
u AS (
  SELECT account_id, month, credit_total AS a, NULL AS b, NULL AS c, NULL AS d FROM o
  UNION ALL SELECT account_id, month, NULL, d, NULL, NULL FROM i
  UNION ALL SELECT s.account_id, month, NULL, NULL, p.prepaid_credit_value_spent, p.live_minutes_value_spent
  FROM p JOIN study_sessions s ON s.session_id = p.session_id WHERE p.type = 'PrepaidCreditPayment')
SELECT account_id, month, coalesce(sum(a), 0) AS credits_ordered, coalesce(sum(b), 0) AS invoiced_dollars,
       coalesce(sum(c), 0) AS prepaid_spent, coalesce(sum(d), 0) AS live_minutes_spent
FROM u GROUP BY account_id, month
