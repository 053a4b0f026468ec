-- Invoice credit and dollar totals per order.
WITH i AS (SELECT order_id, unnest(invoices) AS inv FROM credit_orders)
SELECT order_id, CAST(sum(inv.credit_total) AS DECIMAL(28,2)) AS credit_total,
       CAST(sum(inv.dollar_total) AS DECIMAL(28,2)) AS dollar_total
FROM i GROUP BY order_id
