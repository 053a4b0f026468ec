-- Deals won as customers after a visit, by the stage the contact came through.
WITH bots AS (
  SELECT DISTINCT anonymous_id FROM web_page_views
  WHERE anonymous_id IS NOT NULL AND (context_user_agent LIKE '%PingdomPageSpeed%' OR lower(context_user_agent) LIKE '%bot%')),
ch AS (SELECT blended_user_id, CASE WHEN lower(referrer_medium) IN ('cpc', 'ppc', 'paidsearch', 'paid search') THEN 'Paid Search'
            WHEN lower(referrer_medium) IN ('display', '+cta+start+free+today', 'sponcon', 'social-paid', 'fbdvby') THEN 'Display'
            WHEN lower(referrer_medium) IN ('email', 'nurture') OR lower(referrer_source) = 'email' THEN 'Email'
            WHEN lower(referrer_medium) = 'referral' THEN 'Referral'
            WHEN lower(referrer_medium) IN ('social', 'rss') THEN 'Social'
            WHEN lower(referrer_medium) IN ('organic', 'search')
                 OR (lower(referrer_medium) = 'unknown' AND lower(referrer_source) IN ('google', 'yahoo!')) THEN 'Organic Search'
            WHEN lower(referrer_medium) IN ('direct', '', 'invite') OR referrer_medium IS NULL THEN 'Direct'
            ELSE '(Other)' END AS channel_grouping FROM visitor_attribution),
visits AS (
  SELECT DISTINCT CAST(s.session_start_tstamp AT TIME ZONE 'UTC' AS DATE) AS pageview_date,
         CAST(CAST(s.session_start_tstamp AT TIME ZONE 'UTC' AS DATE) - CAST(dayofweek(CAST(s.session_start_tstamp AT TIME ZONE 'UTC' AS DATE)) AS INTEGER) AS DATE) AS week_start,
         ch.channel_grouping, s.blended_user_id
  FROM web_sessions s LEFT JOIN ch ON ch.blended_user_id = s.blended_user_id
  WHERE s.first_event = 'website_page' AND s.anonymous_id IS NOT NULL
    AND s.anonymous_id NOT IN (SELECT anonymous_id FROM bots)),
vw AS (SELECT DISTINCT week_start, channel_grouping, blended_user_id FROM visits), lc AS (
  SELECT contact_id, created_at, user_id,
         CASE WHEN email IS NULL THEN NULL WHEN strpos(email, '@') > 0 THEN substr(email, strpos(email, '@') + 1) ELSE email END AS email_domain,
         CASE WHEN regexp_full_match(lead_ms, '[+-]?[0-9]{1,18}') THEN make_timestamp(CAST(lead_ms AS BIGINT) * 1000) END AS lead_at, CASE WHEN regexp_full_match(mql_ms, '[+-]?[0-9]{1,18}') THEN make_timestamp(CAST(mql_ms AS BIGINT) * 1000) END AS mql_at, CASE WHEN regexp_full_match(pql_ms, '[+-]?[0-9]{1,18}') THEN make_timestamp(CAST(pql_ms AS BIGINT) * 1000) END AS pql_at, CASE WHEN regexp_full_match(sql_ms, '[+-]?[0-9]{1,18}') THEN make_timestamp(CAST(sql_ms AS BIGINT) * 1000) END AS sql_at,
         CASE WHEN regexp_full_match(opportunity_ms, '[+-]?[0-9]{1,18}') THEN make_timestamp(CAST(opportunity_ms AS BIGINT) * 1000) END AS opportunity_at, CASE WHEN regexp_full_match(customer_ms, '[+-]?[0-9]{1,18}') THEN make_timestamp(CAST(customer_ms AS BIGINT) * 1000) END AS customer_at, CASE WHEN regexp_full_match(subscriber_ms, '[+-]?[0-9]{1,18}') THEN make_timestamp(CAST(subscriber_ms AS BIGINT) * 1000) END AS subscriber_at,
         CASE WHEN regexp_full_match(evangelist_ms, '[+-]?[0-9]{1,18}') THEN make_timestamp(CAST(evangelist_ms AS BIGINT) * 1000) END AS evangelist_at, CASE WHEN regexp_full_match(other_ms, '[+-]?[0-9]{1,18}') THEN make_timestamp(CAST(other_ms AS BIGINT) * 1000) END AS other_at
  FROM crm_contacts),
lcf AS (
  SELECT *, coalesce(email_domain IN ('gmail.com', 'yahoo.com', 'hotmail.com', 'outlook.com', 'yahoo.ca', 'mail.ru', '163.com', 'yahoo.fr')
                     OR starts_with(email_domain, 'yahoo'), false) AS is_freemail
  FROM lc), deals AS (SELECT contact_id, d.deal_id, d.deal_created_at, d.is_deleted FROM (SELECT contact_id, unnest(deals) AS d FROM crm_contacts))
SELECT vw.week_start, vw.channel_grouping, count(DISTINCT d.deal_id) AS customer_deals,
       count(DISTINCT CASE WHEN c.opportunity_at >= CAST(vw.week_start AS TIMESTAMPTZ) THEN d.deal_id END) AS from_opp_stage,
       count(DISTINCT CASE WHEN NOT coalesce(c.opportunity_at >= CAST(vw.week_start AS TIMESTAMPTZ), false) THEN d.deal_id END) AS from_other_pathways,
       count(DISTINCT CASE WHEN NOT coalesce(c.opportunity_at >= CAST(vw.week_start AS TIMESTAMPTZ), false) AND c.sql_at >= CAST(vw.week_start AS TIMESTAMPTZ) THEN d.deal_id END) AS direct_from_sql,
       count(DISTINCT CASE WHEN NOT coalesce(c.opportunity_at >= CAST(vw.week_start AS TIMESTAMPTZ), false) AND c.pql_at >= CAST(vw.week_start AS TIMESTAMPTZ) THEN d.deal_id END) AS direct_from_pql,
       count(DISTINCT CASE WHEN NOT coalesce(c.opportunity_at >= CAST(vw.week_start AS TIMESTAMPTZ), false) AND c.lead_at >= CAST(vw.week_start AS TIMESTAMPTZ) THEN d.deal_id END) AS direct_from_lead
FROM vw JOIN lc c ON CAST(c.user_id AS VARCHAR) = vw.blended_user_id
  AND c.customer_at >= CAST(vw.week_start AS TIMESTAMPTZ) AND c.created_at >= CAST(vw.week_start AS TIMESTAMPTZ)
JOIN deals d ON d.contact_id = c.contact_id
  AND CAST(c.customer_at AT TIME ZONE 'UTC' AS DATE) >= CAST(d.deal_created_at AT TIME ZONE 'UTC' AS DATE)
GROUP BY 1, 2
