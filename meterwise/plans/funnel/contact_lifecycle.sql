-- Parsed CRM contacts.
WITH lc AS (
  SELECT contact_id, created_at, user_id,
         CASE WHEN email IS NULL THEN NULL WHEN strpos(email, '@') > 0 THEN substr(email, strpos(email, '@') + 1) ELSE email END AS email_domain,
         CASE WHEN regexp_full_match(lead_ms, '[+-]?[0-9]{1,18}') THEN make_timestamp(CAST(lead_ms AS BIGINT) * 1000) END AS lead_at, CASE WHEN regexp_full_match(mql_ms, '[+-]?[0-9]{1,18}') THEN make_timestamp(CAST(mql_ms AS BIGINT) * 1000) END AS mql_at, CASE WHEN regexp_full_match(pql_ms, '[+-]?[0-9]{1,18}') THEN make_timestamp(CAST(pql_ms AS BIGINT) * 1000) END AS pql_at, CASE WHEN regexp_full_match(sql_ms, '[+-]?[0-9]{1,18}') THEN make_timestamp(CAST(sql_ms AS BIGINT) * 1000) END AS sql_at,
         CASE WHEN regexp_full_match(opportunity_ms, '[+-]?[0-9]{1,18}') THEN make_timestamp(CAST(opportunity_ms AS BIGINT) * 1000) END AS opportunity_at, CASE WHEN regexp_full_match(customer_ms, '[+-]?[0-9]{1,18}') THEN make_timestamp(CAST(customer_ms AS BIGINT) * 1000) END AS customer_at, CASE WHEN regexp_full_match(subscriber_ms, '[+-]?[0-9]{1,18}') THEN make_timestamp(CAST(subscriber_ms AS BIGINT) * 1000) END AS subscriber_at,
         CASE WHEN regexp_full_match(evangelist_ms, '[+-]?[0-9]{1,18}') THEN make_timestamp(CAST(evangelist_ms AS BIGINT) * 1000) END AS evangelist_at, CASE WHEN regexp_full_match(other_ms, '[+-]?[0-9]{1,18}') THEN make_timestamp(CAST(other_ms AS BIGINT) * 1000) END AS other_at
  FROM crm_contacts),
lcf AS (
  SELECT *, coalesce(email_domain IN ('gmail.com', 'yahoo.com', 'hotmail.com', 'outlook.com', 'yahoo.ca', 'mail.ru', '163.com', 'yahoo.fr')
                     OR starts_with(email_domain, 'yahoo'), false) AS is_freemail
  FROM lc)
SELECT contact_id, created_at, user_id, email_domain, is_freemail, lead_at, mql_at, pql_at, sql_at, opportunity_at,
       customer_at, subscriber_at, evangelist_at, other_at FROM lcf
