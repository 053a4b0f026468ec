-- Devices with a bot or uptime-monitor user agent.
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
vw AS (SELECT DISTINCT week_start, channel_grouping, blended_user_id FROM visits)
SELECT anonymous_id FROM bots
