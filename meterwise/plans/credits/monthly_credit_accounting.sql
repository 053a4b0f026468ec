-- Credits used and invoiced per completion month and orderer.
WITH o AS (
  SELECT * FROM credit_orders WHERE state = 'completed' AND created_at >= TIMESTAMPTZ '2019-01-17 00:00:00+00'),
li AS (SELECT order_id, unnest(line_items) AS item FROM o),
studies AS (SELECT order_id FROM li WHERE item.product_type = 'Study'),
pays AS (SELECT order_id, unnest(payments) AS pay FROM o),
spend AS (
  SELECT pays.order_id, pay.prepaid_credit_id AS prepaid_credit_id,
         CAST(sum(pay.prepaid_credit_value_spent) AS DECIMAL(28,2)) AS prepaid_spent
  FROM studies JOIN pays ON pays.order_id = studies.order_id
  WHERE pay.type = 'PrepaidCreditPayment'
  GROUP BY 1, 2),
credits AS (
  SELECT DISTINCT pay.prepaid_credit_id AS prepaid_credit_id, pay.credit_type AS credit_type,
         pay.credit_expires_at AS credit_expires_at
  FROM (SELECT unnest(payments) AS pay FROM credit_orders) WHERE pay.prepaid_credit_id IS NOT NULL),
non_refund AS (
  SELECT DISTINCT s.order_id, s.prepaid_spent, CAST(c.credit_expires_at AS DATE) AS expiration_date
  FROM spend s LEFT JOIN credits c ON c.prepaid_credit_id = s.prepaid_credit_id
  WHERE c.credit_type IS DISTINCT FROM 'refund'),
inv AS (
  SELECT order_id, sum(i.credit_total) AS invoiced
  FROM (SELECT order_id, unnest(invoices) AS i FROM credit_orders) GROUP BY order_id),
q AS (
  SELECT * FROM credit_orders
  WHERE state = 'completed' AND type = 'PrepaidCreditOrder' AND created_at >= TIMESTAMPTZ '2019-01-17 00:00:00+00'
    AND account_owner_email ILIKE '%accounts.%')
SELECT CAST(date_trunc('month', q.completed_at) AS DATE) AS order_completion_month, q.orderer_email,
       CAST(sum(q.credit_total) AS DECIMAL(28,2)) AS credits_used, CAST(sum(inv.invoiced) AS DECIMAL(28,2)) AS invoiced_credits
FROM q LEFT JOIN non_refund n ON n.order_id = q.order_id LEFT JOIN inv ON inv.order_id = q.order_id
GROUP BY 1, 2
