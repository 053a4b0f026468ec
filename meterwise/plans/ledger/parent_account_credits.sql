-- Credits per top CRM account.
WITH cur AS (
WITH c AS (
  SELECT *, rank() OVER (PARTITION BY account_uuid
                         ORDER BY published_at DESC NULLS FIRST, point_hold DESC NULLS FIRST, event_uuid DESC NULLS FIRST) AS r
  FROM ledger_events WHERE event_type IN ('ACCOUNT_PROVISIONED', 'SESSION_LAUNCHED'))
SELECT account_uuid, subscription_uuid, workspace_uuid, event_uuid, event_type, published_at, points_available,
       point_cost, point_hold, points_available + point_cost AS session_units_purchased
FROM c WHERE r = 1),
one AS (SELECT DISTINCT * FROM cur),
crm AS (SELECT *, left(coalesce(parent_account_id, nullif(split_part(parent_link, 'https://crm.example/', 2), '')), 15) AS up FROM crm_accounts WHERE is_deleted = false),
par AS (SELECT left(crm_account_id, 15) AS short, min(crm_account_id) AS id FROM crm GROUP BY 1),
top AS (SELECT crm.crm_account_id, coalesce(par.id, crm.crm_account_id) AS top_id FROM crm LEFT JOIN par ON par.short = crm.up),
app AS (SELECT account_uuid, arg_min(crm_account_id, account_id) AS crm_account_id FROM (SELECT * REPLACE (coalesce(crm_account_id, '') AS crm_account_id) FROM app_accounts WHERE is_deleted = false) GROUP BY 1)
SELECT top.top_id AS parent_crm_account_id, max(n.name) AS parent_name, count(DISTINCT one.account_uuid) AS accounts,
       CAST(sum(session_units_purchased) AS BIGINT) AS session_units_purchased, CAST(sum(points_available) AS BIGINT) AS points_available,
       CAST(sum(point_cost) AS BIGINT) AS point_cost, CAST(sum(point_hold) AS BIGINT) AS point_hold
FROM one LEFT JOIN app ON app.account_uuid = one.account_uuid LEFT JOIN top ON top.crm_account_id = app.crm_account_id
LEFT JOIN crm n ON n.crm_account_id = top.top_id GROUP BY top.top_id
