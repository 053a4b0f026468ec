-- Monthly customer bridge, over every entity in every month.
WITH em AS (
  SELECT coalesce(nullif(account_id, ''), organization_id) AS entity_id,
         CAST(date_trunc('month', timestamp_hour AT TIME ZONE 'UTC') AS DATE) AS month, sum(usage_total) AS u
  FROM usage_hours GROUP BY ALL),
months AS (SELECT CAST(unnest(generate_series((SELECT min(month) FROM em), (SELECT max(month) FROM em), INTERVAL 1 MONTH)) AS DATE) AS month),
grid AS (
  SELECT e.entity_id, m.month, em.entity_id IS NOT NULL AS seen, coalesce(em.u >= 100, false) AS active
  FROM (SELECT DISTINCT entity_id FROM em) e CROSS JOIN months m
  LEFT JOIN em ON em.entity_id IS NOT DISTINCT FROM e.entity_id AND em.month = m.month),
w AS (
  SELECT *, coalesce(lag(active) OVER o, false) AS before,
         coalesce(bool_or(active) OVER (o ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS ever
  FROM grid WINDOW o AS (PARTITION BY entity_id ORDER BY month))
SELECT month, count(*) FILTER (before) AS opening_customers, count(*) FILTER (active AND NOT ever) AS new_customers,
       count(*) FILTER (active AND ever AND NOT before) AS returning_customers, count(*) FILTER (before AND NOT active) AS lost_customers,
       count(*) FILTER (before AND NOT seen) AS silent_customers, count(*) FILTER (active) AS closing_customers
FROM w GROUP BY month
