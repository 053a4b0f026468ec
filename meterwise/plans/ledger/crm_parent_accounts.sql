WITH live AS (
    SELECT *, left(crm_account_id, 15) AS short_id,
           left(coalesce(parent_account_id, nullif(regexp_extract(parent_link, 'https?://[^/\s"'']+/([A-Za-z0-9]{15,18})', 1), '')), 15) AS parent_short_id
    FROM crm_accounts
    WHERE is_deleted = false
)
SELECT a.account_id,
       c.crm_account_id,
       c.name AS crm_account_name,
       p.crm_account_id AS parent_crm_account_id,
       p.name AS parent_account_name
FROM app_accounts AS a
LEFT JOIN live AS c ON c.short_id = left(a.crm_account_id, 15)
LEFT JOIN live AS p ON p.short_id = c.parent_short_id
WHERE a.is_deleted = false
