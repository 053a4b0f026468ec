-- Value spent on known sessions per payment type and state.
WITH p AS (SELECT unnest(payments) AS pay FROM credit_orders)
SELECT pay.type AS type, pay.state AS state, count(*) AS payments,
       CAST(sum(pay.prepaid_credit_value_spent) AS DECIMAL(28,2)) AS prepaid_credit_value_spent,
       CAST(sum(pay.live_minutes_value_spent) AS DECIMAL(28,2)) AS live_minutes_value_spent
FROM p JOIN study_sessions s ON s.session_id = pay.session_id
GROUP BY 1, 2
