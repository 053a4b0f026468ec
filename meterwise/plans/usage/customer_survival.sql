-- Kaplan-Meier survival, each age counted over all customers.
WITH em AS (
  SELECT coalesce(nullif(account_id, ''), organization_id) AS e, date_trunc('month', timestamp_hour AT TIME ZONE 'UTC') AS m, sum(usage_total) AS u
  FROM usage_hours GROUP BY ALL),
lives AS (
  SELECT e, date_diff('month', min(m), max(m)) AS age, max(m) = (SELECT max(m) FROM em) AS stays FROM em WHERE u >= 100 GROUP BY e),
ages AS (SELECT CAST(unnest(range(0, (SELECT max(age) + 2 FROM lives))) AS INTEGER) AS months_since),
counted AS (
  SELECT months_since, count(*) FILTER (CASE WHEN stays THEN age ELSE age + 1 END >= months_since) AS at_risk,
         count(*) FILTER (NOT stays AND age + 1 = months_since) AS churned
  FROM ages CROSS JOIN lives GROUP BY months_since)
SELECT months_since, at_risk, churned, product(1 - churned / at_risk) OVER (ORDER BY months_since) AS survival_rate
FROM counted WHERE at_risk > 0
