-- Share of each acquisition cohort active again N months after its first active month.
WITH em AS (
  SELECT CASE WHEN account_id IS NULL OR account_id = '' THEN organization_id ELSE account_id END AS entity_id,
         CAST(date_trunc('month', timestamp_hour AT TIME ZONE 'UTC') AS DATE) AS month,
         sum(usage_total) AS usage_total
  FROM usage_hours GROUP BY 1, 2),
act AS (SELECT entity_id, month FROM em WHERE usage_total >= 100),
coh AS (SELECT entity_id, min(month) AS cohort_month FROM act GROUP BY 1),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY 1),
lastm AS (SELECT max(month) AS last_month FROM em),
grid AS (
  SELECT cohort_month, cohort_size,
         unnest(range(0, CAST(date_diff('month', cohort_month, last_month) AS BIGINT) + 1)) AS months_since
  FROM sz, lastm),
ret AS (
  SELECT coh.cohort_month, date_diff('month', coh.cohort_month, act.month) AS months_since, count(*) AS n
  FROM act JOIN coh USING (entity_id) GROUP BY 1, 2)
SELECT grid.cohort_month, CAST(grid.months_since AS INTEGER) AS months_since, CAST(cohort_size AS BIGINT) AS cohort_size,
       CAST(coalesce(n, 0) AS BIGINT) AS active_entities, coalesce(n, 0) / cohort_size AS retention_rate
FROM grid LEFT JOIN ret ON ret.cohort_month = grid.cohort_month AND ret.months_since = grid.months_since
