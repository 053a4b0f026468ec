-- Page views in the common 23-column event shape.
SELECT anonymous_id, context_library_name, context_library_version, 'website_page' AS event, title AS event_text,
       CAST(NULL AS VARCHAR) AS first_ab_test, id, loaded_at, original_timestamp, received_at, referrer, sent_at,
       CAST(NULL AS BIGINT) AS team_id, "timestamp", url, context_user_agent AS user_agent, CAST(NULL AS VARCHAR) AS user_id,
       context_campaign_content AS utm_content, context_campaign_medium AS utm_medium, context_campaign_name AS utm_campaign,
       context_campaign_source AS utm_source, context_campaign_term AS utm_term, uuid_ts
FROM web_page_views
